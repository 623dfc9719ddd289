import random

import xxhash
from pyspark.sql import functions as F

from gridcast.llm import simhash


def test_fingerprints_by_their_definition():
    for text in (b"A b C a b c  a", b"one two", b"x"):
        words = text.lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprints([text, None, b" "], 3, 42).tolist() == [expected, 0, 0]


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains of fingerprints a few bits apart
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3) << rng.randrange(64))
    prints += prints[:40]
    rng.shuffle(prints)
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    got = {r["id"]: r["component_id"] for r in simhash.near_duplicate_groups(table, 2).collect()}
    assert [got[i] for i in range(len(prints))] == group


def test_one_of_each_group_stays(documents, no_documents):
    kept = simhash.keep_one_per_group(documents, "doc_id", "text")
    assert kept.columns == documents.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert {0, 3} <= ids and not ids & {1, 10, 4, 5}
    assert simhash.keep_one_per_group(no_documents, "doc_id", "text").count() == 0
    with_null = documents.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert simhash.keep_one_per_group(with_null, "doc_id", "text").where("doc_id is null").count() == 1
