"""Sinks: stage tables, target tables, predictions and importance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None,
                partition_by: list[str] | None = None, fmt: str = "parquet",
                replace_partitions: bool = False) -> None:
    """Writes a table, replacing any earlier one at ``path``.

    ``cluster_by`` range-partitions and sorts the rows (for example by meter and time):
    range partitioning samples the keys, so a key with very many rows is split over
    several files instead of landing in one task. With ``replace_partitions`` only the
    partitions present in ``df`` are replaced (dynamic partition overwrite), which
    makes re-running one batch of a larger build idempotent. Parquet tables are compressed
    with zstd, as the wide feature tables take most of a job's disk space.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV table with a header row, replacing any earlier one."""
    write_table(df, path, fmt="csv")


def write_small_sorted_csv(df: DataFrame, path: str, order) -> None:
    """A small report (one row per feature, say) as a single sorted CSV file."""
    df.coalesce(1).sortWithinPartitions(*order).write.mode("overwrite").option("header", True).csv(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", by_partition: bool = False) -> DataFrame | None:
    """The table at ``path``, or None when none was written there to its end.

    Tables whose partitions are replaced one by one (``by_partition``) get no success marker;
    each of their partitions appears once it is complete."""
    if not by_partition:
        return spark.read.format(fmt).load(path) if is_complete(spark, path) else None
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a job has written the table at ``path`` to its end, going by Spark's success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
