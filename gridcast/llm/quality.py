"""Quality rules judged per host.

Each document is measured and held against a few rules. The share of a host's documents
that fail a rule says more than one document can, but not for hosts with few documents:
their shares are drawn towards the share of all hosts, by a beta prior fitted to how much
hosts differ. A host that fails a rule too often loses all of its documents.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.blocks import blocks
from gridcast.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered[i:i + size] = b"\1" * size
    return sum(covered)


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text; all 0 for an empty or null one."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words),
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words))


def measured(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """``(id, host)`` and the ``MEASURES`` of each row, over its whole text.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their code
    points, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows that occur again in the text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], rows.schema["host"], *(T.StructField(m, T.LongType()) for m in MEASURES)])

    def run(batches):
        for part in blocks(batches, "text"):
            columns = zip(*map(measure, part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
                ["id", "host", *MEASURES])

    return rows.mapInArrow(run, schema)


def base_rule() -> Column:
    """True for texts under 50 words, or with over half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


#: The rules that a document can fail, as conditions on its measures.
RULES = {
    "short": lambda: F.col("n_words") < 50,
    "repetitive": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > F.col("n_words"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
}


def host_rates(documents: DataFrame) -> DataFrame:
    """``(host, rule, documents, failures, rate)``, with shrunken rates.

    For each rule, the prior has the mean of all documents and the strength at which
    hosts vary as much as they do beyond chance (by the method of moments). Hosts that
    vary no more than by chance all get the common rate."""
    failures = [F.sum(rule().cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = documents.groupBy("host").agg(F.count("*").alias("documents"), *failures)
    hosts = hosts.unpivot(["host", "documents"], list(RULES), "rule", "failures")
    hosts = stored(hosts, "host-failures")
    n, failed = F.col("documents"), F.col("failures")
    means = hosts.groupBy("rule").agg((F.sum(failed) / F.sum(n)).alias("mean"))
    # By chance alone, each host adds the variance of one document to this sum.
    apart = n * F.pow(failed / n - F.col("mean"), 2) - F.col("mean") * (1 - F.col("mean"))
    spread = hosts.join(means, "rule").groupBy("rule", "mean").agg((F.sum(apart) / F.sum(n)).alias("between"))
    prior = spread.select(
        "rule", "mean", F.when(F.col("between") > 0, F.greatest(F.lit(0.0), F.col("mean") * (1 - F.col("mean")) / F.col("between") - 1))
        .alias("strength"))
    shrunk = (failed + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    return hosts.join(prior, "rule").select("host", "rule", "documents", "failures",
                                            F.coalesce(shrunk, "mean").alias("rate"))


def judged(documents: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``host_failed`` and ``kept`` to measured documents.

    A document is kept if it fails no rule and its host fails none at a shrunken rate
    above ``max_rate``. Documents without a host are judged as one host."""
    verdicts = host_rates(documents).groupBy(F.col("host").alias("_host")).agg(
        (F.max("rate") > max_rate).alias("host_failed"))
    own = [rule() for rule in RULES.values()]
    failed = own[0]
    for rule in own[1:]:
        failed = failed | rule
    return (documents.join(stored(verdicts, "host-verdicts"), F.col("host").eqNullSafe(F.col("_host")))
            .withColumn("base_failed", base_rule())
            .withColumn("kept", ~(failed | F.col("host_failed"))).drop("_host"))
