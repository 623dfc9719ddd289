"""From raw documents to sampled piece ids for training, in five stages.

Toxic documents go, then lines that repeat earlier ones, then near duplicates; what is left
is mixed to the sources' target weights and cut into pieces. Each stage takes (spark, docs,
tables_dir) and works on all that the one before kept. All but the last return the columns
of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import jobs, lines, mixing, pieces, simhash, toxicity
from gridcast.llm.storage import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    model = jobs.toxicity_model(docs, jobs.table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model, "doc_id", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus.

    A document of which nothing but white space is left goes as a whole."""
    found = lines.without_repeated_lines(docs, "doc_id", "text")
    hollow = (F.col("dropped_lines") > 0) & ~F.col("kept_text").rlike(mixing.WORD)
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return found.where(~F.coalesce(hollow, F.lit(False))).select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.keep_one_per_group(docs, "doc_id", "text", shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs, "doc_id", "source", "text")


def sample_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Different segmentations of each document into piece ids.

    Documents that the mix repeats are drawn from together, so that no repeat gets the
    segmentations of another."""
    return jobs.segmentations(docs.groupBy("doc_id", "text").agg(F.count("*").alias("times")), times_col="times")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", sample_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages on the documents; each one's result is written and read again."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
