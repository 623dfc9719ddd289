"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_distance`` bits are linked. To find the
links without comparing all pairs, every distinct fingerprint is sent to all values
within half that distance; two fingerprints are close enough exactly when they meet
at one of these values.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.blocks import blocks
from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored

BITS = 64


def text_fingerprints(texts: list[bytes | None], shingle_words: int, seed: int) -> np.ndarray:
    """The 64-bit SimHash of each text, as unsigned integers."""
    digests: list[bytes] = []
    ends = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        # bytes.lower() and bytes.split() know only ASCII letters and ASCII white space.
        words = text.lower().split() if text else []
        shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words] * bool(words)
        digests += [xxhash.xxh64_digest(b" ".join(s), seed) for s in shingles]
        ends[i] = len(digests)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    filled = ends > starts
    out = np.zeros(len(texts), dtype=np.uint64)
    if filled.any():
        bits = np.unpackbits(np.frombuffer(b"".join(digests), dtype=np.uint8)).reshape(-1, BITS)
        ones = np.add.reduceat(bits, starts[filled], axis=0, dtype=np.int32)
        major = 2 * ones > (ends - starts)[filled, None]
        out[filled] = np.packbits(major, axis=1).view(">u8").ravel().astype(np.uint64)
    return out


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``(id, fingerprint)`` per row; the fingerprint is a long with the 64 bits.

    Words are runs of anything but ASCII white space, with A-Z in lower case, and
    shingles are ``shingle_words`` of them in a row, repeats included. A shorter text
    is one shingle; an empty or null text has fingerprint 0. Other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])

    def run(batches):
        for part in blocks(batches, "text"):
            prints = text_fingerprints(part.column("text").to_pylist(), shingle_words, seed)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, schema)


def ball(radius: int) -> list[int]:
    """The signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_duplicate_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``prints`` (id, fingerprint).

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits, which must be even. Equal fingerprints are one
    node, so copies cost nothing beyond the first. At a value where fingerprints meet
    any two are within the distance, so linking each to the one with the smallest id
    loses no link. Rows with a null id join the group of their fingerprint."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is emitted on either side")
    prints = stored(prints, "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-nodes")
    variants = nodes.where(F.col("node").isNotNull()).select(
        "node", "fingerprint", F.explode(F.lit(ball(max_distance // 2))).alias("mask"))
    # A window holds at most one row per value of the ball, as fingerprints are distinct.
    at = Window.partitionBy("variant")
    met = (variants.select("node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
           .withColumn("first", F.min(F.struct("node", "fingerprint")).over(at))
           .where(F.col("first.node") < F.col("node"))
           .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= max_distance))
    roots = connected_components(met.select("node", F.col("first.node").alias("to")), "node", "to")
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3,
                       max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the smallest id stays.

    All columns are returned as they are. Rows that share an id count as one document
    and stay together; rows with a null id stay."""
    groups = near_duplicate_groups(fingerprints(docs, id_col, text_col, shingle_words), max_distance)
    dropped = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias("dropped")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key"))
    return rows.join(dropped, F.col("key") == F.col("dropped"), "left_anti").select("row.*")
