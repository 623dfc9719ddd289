"""Mixing sources to target weights without sorting the documents.

Every document has a fixed hash. A source that shall give a share of its words gives
the documents whose hash lies below a threshold. Histograms of words over ranges of the
hash find the threshold: first coarse ranges, then only the range in which the budget
runs out, split again, until that range holds a single hash. A larger budget keeps all
documents of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

#: Each pass splits a range of hashes into 2**STEP_BITS parts.
STEP_BITS, HASH_BITS = 10, 60

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(totals: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Adds ``weight`` to one row per source: the weights in turn, by source name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return totals.withColumn("weight", F.element_at(F.lit(list(weights)), (turn + 1).cast("int")))


def source_targets(totals: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``(source, total, weight)``: each source's share of all words.

    Shares follow the weights, but none exceeds ``max_repeats`` times its source's
    words; what is cut goes to the others by weight. With the sources in order of the
    level at which they are full, the common level is the largest of those that hold
    if all sources before one are full."""
    if max_repeats < 1:
        raise ValueError("max_repeats must be 1 or more, or the shares can't add up to all words")
    full = F.col("total") * F.lit(float(max_repeats))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    left = F.sum("total").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = totals.withColumn("_level", left / F.sum("weight").over(rest))
    share = F.max("_level").over(every) * F.col("weight")
    return level.withColumn("target", F.least(full, share)).drop("_level")


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, below)``: rows with ``hash < below`` hold about ``budget`` words.

    ``rows`` has (source, size, hash), ``budgets`` (source, budget). The words below the
    threshold miss the budget by at most half the size of the rows at a single hash."""
    frontier = budgets.select("source", F.col("budget").cast("double").alias("budget"), F.lit(0).cast("long").alias("low"))
    found = None
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        frontier = stored(frontier, "thresholds")
        f = frontier.select(F.col("source").alias("_source"), "budget", "low")
        inside = rows.join(f, F.col("source").eqNullSafe(F.col("_source"))
                           & (F.shiftright("hash", shift + STEP_BITS) == F.shiftright("low", shift + STEP_BITS)))
        parts = (inside.groupBy("source", "budget", F.shiftright("hash", shift).alias("part"))
                 .agg(F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        # The first range that reaches the budget; a budget beyond all words has none.
        cut = (parts.withColumn("upto", upto).where(F.col("upto") >= F.col("budget"))
               .groupBy("source").agg(F.min_by(F.struct("*"), "part").alias("at")).select("at.*")
               .withColumn("rest", F.col("budget") - (F.col("upto") - F.col("words"))))
        cut = stored(cut, "thresholds")
        single = (F.col("first") == F.col("last")) | F.lit(shift == 0)
        done = cut.where(single).select(
            "source", F.when(2 * F.col("rest") >= F.col("words"), F.col("last") + 1).otherwise(F.col("first")).alias("below"))
        found = done if found is None else found.unionByName(done)
        frontier = cut.where(~single).select("source", F.col("rest").alias("budget"),
                                             F.shiftleft("part", shift).alias("low"))
        if frontier.isEmpty():
            break
    return found


def mix_plan(docs: DataFrame, id_col: str, source_col: str, size: Column, seed: int = 0,
             weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: the sized documents and one row per source.

    Returns ``rows`` (id, source, size, hash) and ``plan`` (source, total, target,
    copies, below): each document of a source is taken ``copies`` times, and once more
    if its hash is below ``below``. A null source is a source of its own; documents of
    size 0 never count."""
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                              document_hash(F.col(id_col), seed).alias("hash")), "mix-rows")
    totals = rows.groupBy("source").agg(F.sum("size").alias("total"))
    targets = source_targets(cycled_weights(totals, weights), max_repeats)
    copies = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total"))).otherwise(0).cast("long")
    targets = stored(targets.withColumn("copies", copies), "mix-targets")
    budgets = (targets.withColumn("budget", F.col("target") - F.col("copies") * F.col("total"))
               .where(F.col("budget") > 0))
    cuts = hash_thresholds(rows, budgets).select(F.col("source").alias("_source"), "below")
    plan = (targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "total", "target", "copies", F.coalesce("below", F.lit(0).cast("long")).alias("below")))
    return rows, stored(plan, "mix-plan")


def document_hash(key: Column, seed: int) -> Column:
    """A hash of ``HASH_BITS`` bits, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - HASH_BITS)


def times_taken(hash_col: Column) -> Column:
    """How often a document joined with its source's plan is taken."""
    return F.col("copies") + (hash_col < F.col("below")).cast("long")


def mixed(docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int = 0,
          weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: float = 3.0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken.

    Only the small plan is joined: the documents are filtered where they are read.
    Columns are returned as they are, whatever their names."""
    _, plan = mix_plan(docs, id_col, source_col, word_count(F.col(text_col)), seed, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("_from"),
                       document_hash(F.col(id_col), seed).alias("hash"))
    taken = rows.join(plan, F.col("_from").eqNullSafe(F.col("source"))).withColumn("times", times_taken(F.col("hash")))
    return (taken.where(F.col("times") > 0)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("copy")).select("row.*"))
