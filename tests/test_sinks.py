"""How jobs store their tables."""

from pathlib import Path

import pyarrow.parquet as pq

from gridcast.sources.sinks import write_table


def test_parquet_tables_are_stored_with_zstd(spark, tmp_path):
    write_table(spark.range(100).coalesce(1), str(tmp_path / "table"))
    [file] = Path(tmp_path / "table").glob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
