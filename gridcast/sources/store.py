"""A readings store that merges new exports without duplicating rows.

The store is a Parquet table partitioned by ``version``. Version 0 is the stored
export as it was loaded; each merge writes the distinct rows of the current
version and the new export as the next version, in one job that replaces only
that partition. Readers take the highest version. Spark commits a job's files
only when the job succeeds, so a merge stopped part way leaves the previous
version current and a rerun writes the same next version again; merging an
export that adds nothing writes no new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.sinks import read_table, write_table

VERSION = "version"


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else (cond & part)
    return cond


def current_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int | None]:
    """The rows of the highest stored version and its number (None when empty)."""
    table = read_table(spark, path, by_partition=True)
    if table is None:
        return None, None
    versions = [r[VERSION] for r in table.select(VERSION).distinct().collect()]
    if not versions:
        return None, None
    v = max(versions)
    return table.where(F.col(VERSION) == v).drop(VERSION), v


def initialize(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Loads the first export as version 0 unless the store already has a version."""
    _, v = current_version(spark, path)
    if v is None:
        write_table(rows.withColumn(VERSION, F.lit(0)), path, partition_by=[VERSION], replace_partitions=True)


def merge(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Merges ``new_rows`` (columns matched by name) into the store and returns the
    current rows: the distinct rows of the store and the export together, nulls
    compared equal."""
    current, v = current_version(spark, path)
    if current is None:
        raise ValueError(f"no readings store at {path}")
    cols = current.columns
    incoming = new_rows.select(*cols)
    if v > 0:
        added = incoming.join(current, _null_safe_match(incoming, current, cols), "left_anti")
        if added.limit(1).count() == 0:
            return current
    merged = current.unionByName(incoming).dropDuplicates()
    write_table(merged.withColumn(VERSION, F.lit(v + 1)), path, partition_by=[VERSION], replace_partitions=True)
    return current_version(spark, path)[0]
