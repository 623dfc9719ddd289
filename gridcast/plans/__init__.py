"""End-to-end jobs built from the operators. Every job function that takes
``(spark, tables_dir)`` reads the raw tables of that folder and returns a DataFrame."""
