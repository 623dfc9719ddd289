"""Stage 1 from a folder of CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators.sizing import materialize
from gridcast.plans.stages import clean_readings_frame
from gridcast.sources.csv_exports import export_files, read_exports
from gridcast.sources.readings import READINGS_SCHEMA, WEATHER_SCHEMA, RawTables
from gridcast.sources.sinks import write_csv, write_table

log = logging.getLogger(__name__)


def clean_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The clean, coded readings of all exports in ``folder``, also written as CSV to ``out/clean``.

    ``out/files`` lists the files found and whether they were taken, ``out/report`` the rows
    read. Both replace earlier ones."""
    files = export_files(spark, folder)
    taken = [(f.path, ", ".join(f.columns), f.holds(READINGS_SCHEMA)) for f in files]
    write_table(spark.createDataFrame(taken, "file string, columns string, readings boolean").coalesce(1), f"{out}/files")
    # The text is parsed once; the dictionaries of meters and seasons need all rows before the first is coded.
    readings = materialize(read_exports(files, spark))
    rows = readings.count()
    log.info("%d of %d files hold readings, %d rows", sum(t[2] for t in taken), len(files), rows)
    write_table(spark.createDataFrame([(len(files), sum(t[2] for t in taken), rows)], "files int, taken int, rows long").coalesce(1), f"{out}/report")
    raw = RawTables(readings, spark.createDataFrame([], READINGS_SCHEMA), spark.createDataFrame([], WEATHER_SCHEMA))
    clean = materialize(clean_readings_frame(raw))
    write_csv(clean, f"{out}/clean")
    return clean
