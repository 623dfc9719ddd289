"""Each operator applied to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import alignment, extraction, lines, mixing, neighbours, pieces, quality, sharding, simhash, tokens, toxicity, warc
from gridcast.llm.storage import new_folder, stored

#: Labelled texts that the toxicity classifier learns from, at most.
TRAINING_TEXTS = 10_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard of each document, its slot there, and its shard if one more is added."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.numbered_shards(sized, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes all pages to web archives and lists the records found in them."""
    folder = new_folder(spark, "warc")
    warc.write_warc(table(spark, tables_dir, "pages"), "page_id", "url", "html", folder, date)
    found = warc.read_warc(spark, folder, with_payload=False).where(F.col("gap_reason").isNull())
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"), "archive", "start", "end")


def in_fifth(doc_id: str) -> Column:
    """True for a fixed fifth of all documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_TEXTS) -> toxicity.Model:
    """Learns from the labels of four fifths of the documents."""
    known = labels.where(~in_fifth("doc_id"))
    return toxicity.train(*toxicity.labelled_sample(docs, known, "doc_id", "text", "toxic", max_rows))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, from its text alone."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity_model(docs, table(spark, tables_dir, "labels"))
    return toxicity.scored(docs, model, "doc_id", "text").select(
        F.col("id").alias("doc_id"), in_fifth("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures each document and keeps good ones from hosts that seldom fail."""
    measured = stored(quality.measured(table(spark, tables_dir, "documents"), "doc_id", "source", "text"), "measured")
    return quality.judged(measured).withColumnsRenamed({"id": "doc_id", "host": "source"})


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The nearest vectors, by inner product, of every twentieth vector."""
    found = neighbours.nearest(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as files of token ids and lists what the files hold."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    folder = new_folder(spark, "tokens")
    tokens.write_tokens(table(spark, tables_dir, "documents"), "doc_id", "text", tokenizer, 1, folder)
    return tokens.with_starts(tokens.read_tokens(spark, folder, digest=True)).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line of the corpus."""
    found = lines.without_repeated_lines(table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select("row.doc_id", F.col("kept_text").alias("text"), "dropped_lines")


def segmentations(docs: DataFrame, k: int = 2, tokenizer_dir: str | None = None, times_col: str | None = None) -> DataFrame:
    """``k`` different segmentations of each document into pieces, with their probabilities.

    A row that stands for several documents has their number in ``times_col``."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.sampled(docs, "doc_id", "text", model, k, times_col=times_col).withColumnRenamed("id", "doc_id")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled segmentations of all documents."""
    return segmentations(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest document it is linked with."""
    prints = simhash.fingerprints(table(spark, tables_dir, "documents"), "doc_id", "text", shingle_words=3)
    return simhash.near_duplicate_groups(prints, max_distance=2).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = table(spark, tables_dir, "documents")
    rows, plan = mixing.mix_plan(docs, "doc_id", "source", mixing.word_count(F.col("text")))
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias("doc_id"), "source", "size", F.col("total").alias("source_size"), "target",
        (F.col("size") * mixing.times_taken(F.col("hash"))).alias("taken"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = table(spark, tables_dir, "pages").select("page_id", "url", extraction.extracted("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    found = alignment.aligned(table(spark, tables_dir, "documents"), "doc_id", "text",
                              (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes())
    return found.withColumnRenamed("id", "doc_id")
