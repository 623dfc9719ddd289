"""Lines that repeat an earlier line, exactly or but for one word.

Two lines are one edit apart (a word put in, left out or replaced) exactly when they agree
after at most one word is deleted from each, at the same place if from both. So every line
is sent, under the hash of its words, to itself and to all its forms with one word deleted,
and lines meet where these hashes are equal.

Long texts have many such forms. Of two lines one edit apart, the first or the second half
agrees, so only lines that share a half with another line are sent out at all.

Exact repeats need none of this: they are the lines with equal hashes, however short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.blocks import blocks
from gridcast.llm.storage import sized, stored

#: Shorter lines only go as exact repeats: with fewer words, one edit changes more than a fifth.
MIN_WORDS = 5

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def line_words(line: bytes) -> list[bytes]:
    """The words of a line, in lower case as far as ASCII goes."""
    return line.lower().split()


def signed_hash(data: bytes) -> int:
    value = xxhash.xxh64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def halves(words: list[bytes]) -> list[int]:
    """Hashes of the halves by which a line can be found from a line one edit away.

    Lines are compared at the length of the shorter one, so a line has a first and a
    second half for its own length and for one word less."""
    found = []
    for length in (len(words), len(words) - 1):
        first = length // 2
        found.append(signed_hash(b"%d< " % length + b" ".join(words[:first])))
        found.append(signed_hash(b"%d> " % length + b" ".join(words[len(words) - (length - first):])))
    return found


def variants(words: list[bytes]) -> np.ndarray:
    """Hashes of the line and of its forms without the first, second, ... word.

    A line's hash is a polynomial in the hashes of its words, so a deletion costs two
    operations, however long the line."""
    n = len(words)
    own = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)
    powers = np.cumprod(np.append(np.ones(1, np.uint64), np.full(max(n - 1, 0), BASE, dtype=np.uint64)), dtype=np.uint64)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * powers[:n], dtype=np.uint64)])
    without = upto[:-1] + (upto[-1] - upto[1:]) * np.uint64(INVERSE)
    # The length keeps a word that hashes to 0 from vanishing.
    return np.concatenate([upto[-1:] + np.uint64(n), without + np.uint64(n - 1)]).view(np.int64)


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """True if one word at most must be put in, left out or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def text_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``(id, line, hash, halves)`` for each line with a word; under ``min_words`` words, it has no halves."""
    schema = T.StructType([docs.schema["id"], T.StructField("line", T.IntegerType()), T.StructField("hash", T.LongType()),
                           T.StructField("halves", T.ArrayType(T.LongType()))])

    def run(batches):
        for part in blocks(batches, "text"):
            row, line_no, hashes, half = [], [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                for n, line in enumerate(text.split(b"\n") if text else []):
                    words = line_words(line)
                    if words:
                        row.append(i)
                        line_no.append(n)
                        hashes.append(signed_hash(b" ".join(words)))
                        half.append(halves(words) if len(words) >= min_words else [])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row, pa.int64())), pa.array(line_no, pa.int32()), pa.array(hashes, pa.int64()),
                 pa.array(half, pa.list_(pa.int64()))], ["id", "line", "hash", "halves"])

    return docs.mapInArrow(run, schema)


def line_variants(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The wanted lines' words, and their variants.

    ``wanted`` has (id, lines). Returns (hash, at, words) and (hash, at, place, variant),
    where ``at`` is (id, line) and ``place`` the number of the deleted word, -1 for none."""
    rows = (docs.join(sized(wanted.withColumnRenamed("id", "_id")), F.col("id") == F.col("_id"))
            .select("id", F.posexplode(F.split("text", "\n")), "lines").where(F.array_contains("lines", F.col("pos")))
            .select("id", F.col("pos").alias("line"), F.col("col").cast("binary").alias("text")))
    schema = T.StructType([docs.schema["id"], T.StructField("line", T.IntegerType()), T.StructField("hash", T.LongType()),
                           T.StructField("words", T.ArrayType(T.BinaryType())), T.StructField("variants", T.ArrayType(T.LongType()))])

    def run(batches):
        for part in blocks(batches, "text", 1 << 20):
            words = [line_words(line) for line in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("line"), pa.array([signed_hash(b" ".join(w)) for w in words], pa.int64()),
                 pa.array(words, pa.list_(pa.binary())), pa.array([variants(w) for w in words], pa.list_(pa.int64()))],
                ["id", "line", "hash", "words", "variants"])

    found = stored(rows.mapInArrow(run, schema).withColumn("at", F.struct("id", "line")).drop("id", "line"), "line-variants")
    return found.select("hash", "at", "words"), found.select(
        "hash", "at", F.posexplode("variants").alias("place", "variant")).withColumn("place", F.col("place") - 1)


def earlier_neighbours(forms: DataFrame) -> DataFrame:
    """``(hash, at, first)``: for each line, the earliest of the lines it meets, if one is earlier.

    Lines without the same word place meet each other; a whole line meets those that
    become equal to it by a deletion. Only the earliest of those that meet is looked up,
    so lines that all follow one pattern cost no more than others."""
    deleted = F.col("place") >= 0
    meeting = forms.groupBy("variant", "place").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    whole = meeting.where(~deleted).select("variant", F.lit(True).alias("cut"), F.col("first").alias("first"))
    cut = meeting.where(deleted).groupBy("variant").agg(F.min("first").alias("first")).select(
        "variant", F.lit(False).alias("cut"), "first")
    same_place = (forms.where(deleted).join(meeting.where(deleted & (F.col("first") < F.col("last"))), ["variant", "place"])
                  .select("hash", "at", "first"))
    one_whole = forms.withColumn("cut", deleted).join(whole.unionByName(cut), ["variant", "cut"]).select("hash", "at", "first")
    return (same_place.unionByName(one_whole).where(F.col("first") < F.col("at"))
            .groupBy("hash", "at").agg(F.min("first").alias("first")))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, lines)``: the numbers, from 0, of each document's lines that repeat an earlier one.

    A line repeats another if their words are equal but for one edit, with A-Z in lower
    case and white space aside. Lines are in the order of (id, number), and every line
    with an earlier near-equal one is listed, whether that one is listed or not. Lines under
    ``min_words`` words are listed only if all their words are equal to an earlier line's, and
    lines without a word never. Rows with a null id are left out; of repeated ids, the lines
    count as one document's, and equal places as the same line."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = stored(text_lines(rows.withColumn("text", F.col("text").cast("binary")), min_words), "lines")
    distinct = stored(lines.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("at"), F.max(F.struct("id", "line")).alias("last"),
                                                F.first("halves").alias("halves")), "distinct-lines")
    half = distinct.select("hash", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select("half")
    close = half.join(shared, "half").select("hash").distinct()
    wanted = distinct.join(close, "hash").groupBy("at.id").agg(F.collect_set("at.line").alias("lines"))
    words, forms = line_variants(rows, stored(wanted, "wanted-lines"))
    met = earlier_neighbours(forms)
    # Equal hashes are no proof: the words of each line and its neighbour are compared.
    pairs = (met.join(words.select("at", "words"), "at")
             .join(words.select(F.col("at").alias("first"), F.col("words").alias("others")), "first"))
    near = stored(pairs.where(one_edit("words", "others")).select("hash").distinct(), "near-lines")
    # Of a line that only repeats itself, the first stays; of one with an earlier neighbour, none.
    known = (distinct.where(F.col("at") < F.col("last")).select("hash", "at", F.lit(False).alias("near"))
             .unionByName(distinct.join(near, "hash").select("hash", "at", F.lit(True).alias("near")))
             .groupBy("hash").agg(F.first("at").alias("at"), F.max("near").alias("near")))
    return (lines.select("id", "line", "hash").join(sized(stored(known, "known-lines")), "hash")
            .where(F.col("near") | (F.struct("id", "line") != F.col("at")))
            .groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def one_edit(a: str, b: str):
    @F.udf("boolean", useArrow=True)
    def close(x, y):
        return within_one_edit(list(x), list(y))

    return close(a, b)


def without_repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row as ``row``, its text without repeated lines, and how many lines went.

    Returns (row, kept_text, dropped_lines). Rows without repeated lines, empty and null
    texts among them, keep their text as it is."""
    repeated = stored(repeated_lines(docs, id_col, text_col, min_words), "repeated-lines").withColumnRenamed("id", "_id")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_key"), F.col(text_col).alias("_text"))
    kept = F.array_join(F.filter(F.split("_text", "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    return rows.join(sized(repeated), F.col("_key") == F.col("_id"), "left").select(
        "row", F.when(F.col("lines").isNull(), F.col("_text")).otherwise(kept).alias("kept_text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines"))
