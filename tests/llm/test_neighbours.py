import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import neighbours


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))
    vectors[100:160] = vectors[100]  # ties
    odd = {5: None, 10: [0.0] * 24, 15: [float("nan")] * 24, 20: [None] + [1.0] * 23, 25: [1.0, 2.0], 30: [float("inf")] * 24}
    rows = [(i, odd.get(i, v.tolist()), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec long, v array<double>, score string")
    out = neighbours.nearest(table, "vec", "v", F.col("vec") % 10 == 0, 7).toPandas()
    good = [i for i in range(900) if i not in odd]
    hits = 0
    for q in (i for i in good if i % 10 == 0):
        score = (vectors[good] * vectors[q]).sum(axis=1)
        want = [good[j] for j in np.lexsort((good, -score)) if good[j] != q][:7]
        own = out[out.query_id == q].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 8))
        hits += len(set(own.id) & set(want))
        if q == 100:
            assert list(own.id) == want
    assert hits >= 0.95 * len(out)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec long, v array<float>")
    assert [tuple(r) for r in neighbours.nearest(table, "vec", "v", F.col("vec") == 0, 5).collect()] == [(0, 1, 1, 5.0)]
    assert neighbours.nearest(table.limit(0), "vec", "v", F.lit(True), 5).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [1.0, 0.0, 0.0]), (3, [3.0, 0.0, 1.0]), (4, [5.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v", F.col("vec_id") % 2 == 0, 3)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2.0), (2, 1, 3, 3.0)]
