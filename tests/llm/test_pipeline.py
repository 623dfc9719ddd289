"""The stages of the corpus pipeline on a small table with odd rows."""

from collections import Counter

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd, tmp_path):
    docs = documents = spark.read.parquet(f"{odd}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(str(tmp_path / str(i)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(i)))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.schema == documents.schema
        if i < 3:
            assert 0.85 * before.count() < docs.count() < before.count()
    assert docs.select("doc_id").distinct().count() > 500


def test_repeated_documents_get_segmentations_of_their_own(spark, odd, documents):
    docs = documents.where("doc_id in (0, 1, 4, 8)")
    repeated = docs.unionByName(docs.where("doc_id != 1")).unionByName(docs.where("doc_id = 8"))
    rows = corpus_pipeline.sample_pieces(spark, repeated, odd).collect()
    assert Counter(r["doc_id"] for r in rows) == {0: 4, 1: 2, 4: 1, 8: 6}
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)


def test_stages_take_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
