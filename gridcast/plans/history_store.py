"""Stored history features that new exports bring up to date.

New readings can be later than all stored ones, or late and corrected ones that belong
between them. A meter's features change from its first new reading on, so only these rows
are computed again. The rows just before them, up to the longest window, give the windows
what they need, and the last of them holds the state from which the exponentially weighted
means go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.operators.cleaning import valid_readings
from gridcast.operators.recursive import next_state
from gridcast.operators.series import DEFAULT_CHUNK_ROWS
from gridcast.operators.sizing import broadcast_if_small, materialize
from gridcast.plans.features import KEY_COLUMNS, HistoryRequest, add_history
from gridcast.plans.series import SERIES, number_readings
from gridcast.sources.generations import SINCE, Generations
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, load_raw
from gridcast.sources.workspace import lasting_folder

HISTORY = HistoryRequest(lags=presets.BASE_LAGS, means=presets.ROLLING_MEAN_WINDOWS, emas=presets.EMA_SPANS,
                         energy=presets.ENERGY_WINDOWS)
FEATURES = [*[f"lag_{n}" for n in HISTORY.lags], *[f"rolling_mean_{n}" for n in HISTORY.means],
            *[f"ema_{n}" for n in HISTORY.emas], *HISTORY.energy]
READING = [spec.METER, *SERIES.order]


def history_store(spark: SparkSession, path: str) -> Generations:
    return Generations(spark, path, spec.METER, spec.SEQ)


def update_history(store: Generations, readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> int:
    """Adds raw readings to the stored features and returns how many were new.

    Afterwards the store holds what a full build over all readings would give. Readings that
    are stored already, or fail validation, add nothing; if none is new, nothing is written."""
    place = F.struct(*SERIES.order)
    incoming = valid_readings(readings).select(*READING).dropDuplicates()
    if store.count() == 0:
        rows = number_readings(readings)
        features = add_history(rows, HISTORY, chunk_rows).select(*READING, spec.SEQ, *FEATURES)
        store.add(features, incoming.select(spec.METER).distinct().withColumn(SINCE, F.lit(1).cast("long")))
        return store.rows().count()
    stored = store.rows()
    new = materialize(incoming.join(stored.select(*READING), READING, "left_anti"))
    count = new.count()
    if not count:
        return 0
    first, _ = broadcast_if_small(new.groupBy(spec.METER).agg(F.min(place).alias("first")))
    # One row per meter with new readings: where they begin, after the stored readings before them.
    before = stored.select(*READING, spec.SEQ).join(first, spec.METER).where(place < F.col("first"))
    cuts = first.join(before.groupBy(spec.METER).agg(F.max(spec.SEQ).alias("last")), spec.METER, "left").select(
        spec.METER, (F.coalesce("last", F.lit(0)) + 1).alias(SINCE))
    cuts, _ = broadcast_if_small(materialize(cuts))
    near = stored.join(cuts, spec.METER)
    seq, since = F.col(spec.SEQ), F.col(SINCE)
    states = F.create_map(*[x for n in HISTORY.emas for x in (F.lit(n), next_state(n, spec.KWH))])
    start, _ = broadcast_if_small(near.where(seq == since - 1).select(spec.METER, states.alias("_state")))
    nothing = F.create_map(*[x for n in HISTORY.emas for x in (F.lit(n), F.lit(None).cast("double"))])
    tail = number_readings(near.where(seq >= since).select(*READING).unionByName(new).withColumn(spec.TIME, F.col(spec.TIME).cast("string")))
    tail = (tail.join(cuts, spec.METER).withColumn(spec.SEQ, seq + since - 1).drop(SINCE)
            .join(start, spec.METER, "left").withColumn("_state", F.coalesce("_state", nothing)))
    halo = near.where((seq < since) & (seq >= since - HISTORY.lookback())).select(*READING, spec.SEQ)
    rows = tail.unionByName(halo, allowMissingColumns=True)
    store.add(add_history(rows, HISTORY, chunk_rows, start="_state").select(*READING, spec.SEQ, *FEATURES), cuts)
    return count


def update_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the history features of the older export, then brings them up to date with
    the newer one. Run again on the same tables, it finds its work done."""
    raw = load_raw(spark, tables_dir)
    store = history_store(spark, lasting_folder(spark, "history_features", tables_dir, [OLDER_EXPORT, NEWER_EXPORT]))
    if store.count() == 0:
        update_history(store, raw.older)
    update_history(store, raw.newer)
    return store.rows().select(spec.METER, spec.SEQ, spec.TIME, spec.KWH, *FEATURES)


# Reference SQL (DuckDB), appended to ``SERIES_SQL``. The exponentially weighted means are
# left out, as they have SQL of their own.
UPDATE_HISTORY_FEATURES_SQL = (
    " SELECT meter, seq, x_timestamp, t_kwh, " + ", ".join(
        [f"lag(t_kwh, {n}) OVER w AS lag_{n}" for n in HISTORY.lags]
        + [f"avg(t_kwh) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS rolling_mean_{n}" for n in HISTORY.means]
        + [f"sum(t_kwh) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {name}" for name, n in HISTORY.energy.items()])
    + " FROM series WINDOW w AS (PARTITION BY meter ORDER BY seq)")
