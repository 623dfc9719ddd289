import pytest
from pyspark.sql import functions as F

from gridcast.llm import mixing


def test_targets_are_capped_and_add_up(spark):
    totals = {"a": 1000, "b": 10, "c": 500, None: 5, "d": 0}
    table = spark.createDataFrame(list(totals.items()), "source string, total long")
    out = {r["source"]: r for r in mixing.source_targets(mixing.cycled_weights(table)).collect()}
    assert {s: r["weight"] for s, r in out.items()} == {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    assert sum(r["target"] for r in out.values()) == pytest.approx(1515)
    assert out["b"]["target"] == 30 and out[None]["target"] == 15 and out["d"]["target"] == 0
    assert out["c"]["target"] == pytest.approx(3 * out["a"]["target"])


def test_thresholds_meet_their_budgets(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 3 > 0, "hot").alias("source"), (F.col("id") % 7).alias("size"), mixing.document_hash(F.col("id"), 1).alias("hash"))
    budgets = spark.createDataFrame([("hot", 12_345.0), (None, 777.0)], "source string, budget double")
    below = mixing.hash_thresholds(rows, budgets).withColumnRenamed("source", "s")
    taken = (rows.join(below, F.col("source").eqNullSafe(F.col("s"))).where("hash < below").groupBy("source").agg(F.sum("size")).collect())
    assert {s: abs(n - {"hot": 12_345, None: 777}[s]) <= 3 for s, n in taken} == {"hot": True, None: True}


def test_mix_repeats_rows_as_planned(documents, no_documents):
    mix = mixing.mixed(documents, "doc_id", "source", "text")
    assert mix.columns == documents.columns
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mixed(documents.repartition(3), "doc_id", "source", "text").collect()))
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mixing.mixed(no_documents, "doc_id", "source", "text").count() == 0
