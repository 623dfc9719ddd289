import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.sharding import jump_hash, numbered_shards, shard_of, write_shards


def test_one_more_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    for shards in (1, 2, 39, 40):
        old, new = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        assert set(new[old != new]) == {shards}
        assert abs((old != new).mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(old, minlength=shards).min() > 0.8 * len(keys) / shards


def test_no_shards_is_an_error():
    with pytest.raises(ValueError):
        jump_hash(np.zeros(1, np.uint64), 0)


def test_slots_are_gapless_with_nulls_and_repeats(spark):
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, i, "x") for i in range(300)], "k long, shard long, note string")
    out = numbered_shards(rows, "k", 4).toPandas()
    assert list(out.columns) == ["k", "note", "shard", "slot"] and len(out) == 300
    for _, own in out.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert out[out.k.isna()]["shard"].nunique() == 1
    assert numbered_shards(rows.limit(0), "k", 4).count() == 0


def test_written_shards_hold_all_rows(spark, documents, tmp_path):
    write_shards(documents, "doc_id", 3, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == documents.count()
    assert back.where(F.col("shard") != shard_of(F.col("doc_id"), 3)).count() == 0
