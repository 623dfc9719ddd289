"""Structured Streaming ingest of arriving readings.

Arrival order and lateness are unbounded, so no watermark can retire state: a
repeat may arrive at any time. The jobs are chained through Parquet file sinks,
whose commit log makes each one exactly-once across restarts:

1. ``dedup_stream``: both exports as streams -> ``dropDuplicates`` on all six columns
   (state in the checkpoint) -> append-only file sink of distinct raw rows.
2. Jobs reading that sink as a stream: hourly energy (a streaming aggregation in
   update mode), weather enrichment (a stream-static as-of join) and per-meter
   state (``applyInPandasWithState``). Their ``foreachBatch`` writers replace one
   ``batch_id`` partition per micro-batch, so a replayed batch overwrites itself.
3. ``quarantine_stream`` reads the raw exports and routes failing rows to their own
   table, passing rows to another.

Every job runs with ``availableNow`` and can be restarted from its checkpoint.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from gridcast import spec
from gridcast.functions.checks import reading_failure
from gridcast.functions.timeparts import hour_start
from gridcast.operators.align import asof_join, dedup_weather
from gridcast.operators.cleaning import valid_readings
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, READINGS_SCHEMA, read_weather, table_path
from gridcast.sources.sinks import write_table

BATCH = "batch_id"


def stream_path(path: str) -> str:
    """A glob naming exactly ``path``, which a file stream accepts for a single file
    as well as for a folder of files."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def read_exports_stream(spark: SparkSession, tables_dir: str, with_source: bool = False) -> DataFrame:
    """Both exports as one stream, columns bound by name."""
    parts = []
    for name in (OLDER_EXPORT, NEWER_EXPORT):
        s = spark.readStream.schema(READINGS_SCHEMA).parquet(stream_path(table_path(tables_dir, name)))
        s = s.select(*spec.RAW_COLUMNS)
        parts.append(s.withColumn("source", F.lit(name)) if with_source else s)
    return parts[0].unionByName(parts[1])


def _run(query) -> None:
    query.awaitTermination()


def dedup_stream(spark: SparkSession, tables_dir: str, out: str, checkpoint: str) -> None:
    """Appends each distinct raw row (nulls equal) once to the Parquet table ``out``."""
    rows = read_exports_stream(spark, tables_dir).dropDuplicates(spec.RAW_COLUMNS)
    _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(out))


def read_sink_stream(spark: SparkSession, path: str) -> DataFrame:
    """A file sink's committed rows as a stream."""
    return spark.readStream.schema(READINGS_SCHEMA).parquet(path)


def _replace_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), path,
                    partition_by=[BATCH], replace_partitions=True)
    return write


def hourly_stream(spark: SparkSession, distinct_rows: str, out: str, checkpoint: str) -> None:
    """Energy and readings per meter and clock hour from the distinct-row stream. Each
    micro-batch writes the new totals of the hours it changed."""
    rows = valid_readings(read_sink_stream(spark, distinct_rows))
    agg = rows.groupBy(spec.METER, hour_start(F.col(spec.TIME)).alias("hour_start")).agg(
        F.sum(spec.KWH).alias("kwh"), F.count(F.lit(1)).alias("readings"))
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_batch(out)).trigger(availableNow=True).start())


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest micro-batch."""
    cols = [c for c in table.columns if c not in keys and c != BATCH]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def enrichment_stream(spark: SparkSession, distinct_rows: str, weather_path: str, out: str,
                      checkpoint: str) -> None:
    """Valid distinct readings with the latest weather row at or before their time
    (a stream-static join against the weather intervals; no filling)."""
    weather = dedup_weather(read_weather(spark, weather_path))
    rows = valid_readings(read_sink_stream(spark, distinct_rows))
    joined = asof_join(rows, weather, spec.TIME, spec.WEATHER_TIME, spec.WEATHER_MEASURES)
    _run(joined.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(out))


STATE_ROWS = 20
_STATE_SCHEMA = T.StructType([T.StructField("rows", T.LongType()), T.StructField("recent", T.StringType())])
_OUT_SCHEMA = T.StructType([
    T.StructField(spec.METER, T.StringType()), T.StructField("last_time", T.StringType()),
    T.StructField("last_kwh", T.DoubleType()), T.StructField("rows", T.LongType()),
    T.StructField("mean_last_20", T.DoubleType()),
])
_ORDER = [spec.TIME, *spec.MEASURES]


def _update_meter(key, batches, state):
    """Keeps the meter's row count and its latest ``STATE_ROWS`` rows in series order."""
    if state.exists:
        rows, recent_json = state.get
        recent = pd.DataFrame(json.loads(recent_json), columns=_ORDER)
    else:
        rows, recent = 0, pd.DataFrame(columns=_ORDER)
    for pdf in batches:
        rows += len(pdf)
        recent = pd.concat([recent, pdf[_ORDER]], ignore_index=True) if len(recent) else pdf[_ORDER].copy()
        recent = recent.sort_values(_ORDER, kind="stable").tail(STATE_ROWS).reset_index(drop=True)
    state.update((int(rows), json.dumps(recent.values.tolist())))
    last = recent.iloc[-1]
    yield pd.DataFrame([{
        spec.METER: key[0], "last_time": last[spec.TIME], "last_kwh": float(last[spec.KWH]),
        "rows": int(rows), "mean_last_20": float(recent[spec.KWH].astype(float).mean()),
    }])


def meter_state_stream(spark: SparkSession, distinct_rows: str, out: str, checkpoint: str) -> None:
    """Per meter: latest reading, series rows seen and mean of the latest 20 readings,
    kept in streaming state across micro-batches and restarts."""
    # As text, which sorts as the times do, so that pandas needn't hold years it doesn't know.
    rows = valid_readings(read_sink_stream(spark, distinct_rows)).withColumn(spec.TIME, F.col(spec.TIME).cast("string"))
    state = rows.groupBy(spec.METER).applyInPandasWithState(
        _update_meter, _OUT_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout).withColumn("last_time", F.col("last_time").cast("timestamp_ntz"))
    _run(state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_batch(out)).trigger(availableNow=True).start())


def quarantine_stream(spark: SparkSession, tables_dir: str, clean_out: str, quarantine_out: str,
                      checkpoint: str) -> None:
    """Routes each arriving row: failing rows (with source and first failed check) to
    ``quarantine_out``, passing rows to ``clean_out``."""
    tagged = read_exports_stream(spark, tables_dir, with_source=True).withColumn("reason", reading_failure())
    good_writer = _replace_batch(clean_out)
    bad_writer = _replace_batch(quarantine_out)

    def route(batch: DataFrame, batch_id: int) -> None:
        good_writer(batch.where(F.col("reason").isNull()).drop("reason"), batch_id)
        bad_writer(batch.where(F.col("reason").isNotNull())
                   .select("source", spec.METER, spec.TIME_TEXT, spec.KWH, "reason"), batch_id)

    _run(tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
         .trigger(availableNow=True).start())
