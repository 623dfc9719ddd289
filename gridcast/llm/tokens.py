"""Token ids in binary files, short for frequent tokens.

Ids are replaced by their rank in the corpus, so the most frequent tokens take one byte.
A file is a series of blocks, each followed by ``MARK``. In a block, a head of four
unsigned 32-bit numbers (documents, ids, control bytes, data bytes) comes before the
document keys (signed 64-bit), their numbers of ids (unsigned 32-bit), the control bytes
and the data bytes. A control byte holds the lengths of four ids, two bits each, low bits
first; the data bytes hold the ranks themselves, low byte first. All numbers are little-endian.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.blocks import WordIndex, blocks, worker_memo
from gridcast.llm.storage import stored

MARK = b"\x00end"
HEAD_BYTES = 16
#: Words whose ids a worker remembers before it starts afresh.
MEMORY_WORDS = 500_000

#: For each control byte, the bytes of its four ids.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[:len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < size[:, None]
    return control, values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    size = LENGTHS[control].ravel()[:count]
    start = np.cumsum(size) - size
    values = data[start].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(size > k)
        if not len(longer):
            break
        values[longer] |= data[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def block_bytes(keys: np.ndarray, counts: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = pack(ranks)
    head = np.array([len(keys), len(ranks), len(control), len(data)], dtype="<u4")
    return b"".join(x.tobytes() for x in (head, keys.astype("<i8"), counts.astype("<u4"), control, data))


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, numbers of ids and ranks of each block of a file."""
    at = 0
    while at < len(content):
        docs, ids, controls, size = np.frombuffer(content, "<u4", 4, at).tolist()
        at += HEAD_BYTES
        keys = np.frombuffer(content, "<i8", docs, at)
        counts = np.frombuffer(content, "<u4", docs, at + 8 * docs)
        at += 12 * docs
        control = np.frombuffer(content, np.uint8, controls, at)
        data = np.frombuffer(content, np.uint8, size, at + controls)
        at += controls + size
        if content[at:at + len(MARK)] != MARK:
            raise ValueError("a block of token ids doesn't end where its head says")
        at += len(MARK)
        yield keys, counts, unpack(control, data, ids)


#: Letters, single digits and runs of ASCII marks: a word made of these is cut there before encoding.
PLAIN_PARTS = re.compile(r"[^\W\d_]+|[0-9]|[!-/:-@\[-`{-~]+")
#: Cuts differ around apostrophes and special tokens; lower case, for these capitals.
NOT_PLAIN = re.compile("'|<\\||\u03a3|\u0130")


class WordEncoder:
    """Encodes texts word by word, as the tokenizer never joins across white space.

    The ids of words seen before are remembered, which spares most of the work. When
    there are too many, the first third stays, as frequent words come early. A line end,
    which no word holds, stands for the end of a text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known = WordIndex({b"\n": 0})
        self.parts: dict[str, tuple[int, ...]] = {}
        self.letters: dict[str, str] = {}
        self.pool, self.used = np.full(1 << 16, end_id, dtype=np.uint32), 1
        self.starts, self.sizes = np.zeros(1 << 14, dtype=np.int64), np.ones(1 << 14, dtype=np.int64)

    def forget(self) -> None:
        keep = MEMORY_WORDS // 3
        self.used = int(self.starts[keep])
        self.known = WordIndex(islice(self.known.items(), keep))
        self.parts = {}

    def part_ids(self, part: str) -> tuple[int, ...]:
        """The ids of a run of letters, a digit or a run of marks, in lower case."""
        if (ids := self.parts.get(part)) is None:
            spelled = part
            if not part.isascii():
                for letter in part:
                    if letter not in self.letters:
                        self.letters[letter] = "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
                spelled = "".join(map(self.letters.__getitem__, part))
            ids = self.parts[part] = tuple(token.id for token in self.tokenizer.model.tokenize(spelled))
        return ids

    def word_ids(self, word: str) -> Sequence[int]:
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            return self.part_ids(lower)
        parts = PLAIN_PARTS.findall(lower)
        if (sum(map(len, parts)) == len(lower) and not NOT_PLAIN.search(word) and is_normalized("NFC", word)
                and all(part.isascii() or part.isalpha() for part in parts)):
            return [i for part in parts for i in self.part_ids(part)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def learn(self, words: list[bytes]) -> None:
        ids = [self.word_ids(w.decode()) for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        n, end = len(self.known) - len(words), self.used + len(flat)
        while end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while n + len(words) > len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.pool[self.used:end] = flat
        self.sizes[n:n + len(words)] = sizes
        self.starts[n:n + len(words)] = self.used + np.cumsum(sizes) - sizes
        self.used = end

    def numbers(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words and text ends in turn, and where each text ends."""
        if len(self.known) > MEMORY_WORDS:
            self.forget()
        if len(self.parts) > MEMORY_WORDS // 6:
            self.parts = {}
        # Nothing here refers back to itself; looking for cycles would take a third of the time.
        gc.disable()
        number, at, upto = self.known.__getitem__, [], []
        for text in texts:
            if text:
                at += map(number, text.split())
            at.append(0)
            upto.append(len(at))
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        gc.enable()
        return np.array(at, dtype=np.int64), np.array(upto, dtype=np.int64)

    def expanded(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words, and how many there are up to the end of each word."""
        size = self.sizes[at]
        upto = np.cumsum(size)
        return self.pool[np.repeat(self.starts[at] - upto + size, size) + np.arange(len(at) and upto[-1])], upto

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, each closed by the end id, and their numbers."""
        at, ends = self.numbers(texts)
        ids, upto = self.expanded(at)
        return ids, np.diff(upto[ends - 1], prepend=0)


def encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    return worker_memo(f"words_{zlib.crc32(tokenizer_json.encode())}_{end_id}", lambda: WordEncoder(tokenizer_json, end_id))


def encoded(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int, width: np.dtype) -> DataFrame:
    """``(key, ids)`` for each document, ``ids`` being its ids as numbers of type ``width``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        words = encoder(shared.value, end_id)
        for part in blocks(batches, "text"):
            ids, counts = words.encode(part.column("text").to_pylist())
            ends = np.cumsum(counts, dtype=np.int64) * width.itemsize
            own = pa.Array.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(ids.astype(width))])
            yield pa.RecordBatch.from_arrays([part.column("key"), own], ["key", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(encode, "key long, ids binary")


def ids_of(part: pa.RecordBatch, width: np.dtype) -> np.ndarray:
    """The ids of all documents of a slice of ``encoded``, in turn."""
    return np.frombuffer(b"".join(part.column("ids").to_pylist()), width)


def ids_by_frequency(documents: DataFrame, size: int, width: np.dtype) -> np.ndarray:
    """All ``size`` ids of the vocabulary, most frequent in the corpus first, then by id.

    Each task sends one count per id, and the driver gets one per id of the vocabulary."""
    def count(batches):
        total = np.zeros(size, dtype=np.int64)
        for part in blocks(batches, "ids"):
            total += np.bincount(ids_of(part, width), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])

    found = documents.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[found.column("token").to_numpy()] = found.column("n").to_numpy()
    return np.lexsort((np.arange(size), -counts)).astype(np.uint32)


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int, path: str) -> None:
    """Writes the ids of every whole text below ``path``, in ascending order of the key.

    ``path/ids`` holds the blocks, in files whose names sort as their keys do, and
    ``path/ranking`` the id of each rank. A null text is an empty one: just ``end_id``.
    Keys are whole numbers; rows with a null key are an error. Repeated keys follow each
    other in the order of their ids' bytes. Other columns are ignored.

    Texts are encoded once. Their ids are stored, as their ranks are known only after all
    are counted, and take less room than the texts, so that they are what is sorted."""
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    width = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    documents = stored(encoded(docs, id_col, text_col, tokenizer_json, end_id, width), "token-ids")
    ranking = ids_by_frequency(documents, size, width)
    spark.createDataFrame([(i, int(token)) for i, token in enumerate(ranking)], "rank int, token int").coalesce(1).write.parquet(f"{path}/ranking")
    ranks = np.empty_like(ranking)
    ranks[ranking] = np.arange(len(ranking), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(ranks)

    def write(batches):
        for part in blocks(batches, "ids"):
            counts = pc.binary_length(part.column("ids")).to_numpy() // width.itemsize
            block = block_bytes(part.column("key").to_numpy(), counts, shared.value[ids_of(part, width)])
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    # The text writer copies a string's bytes as they are, and puts the line separator behind them.
    (documents.repartitionByRange("key").sortWithinPartitions("key", "ids").mapInArrow(write, "block binary")
     .select(F.col("block").cast("string")).write.option("lineSep", MARK.decode()).text(f"{path}/ids"))


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """``(file, place, key, start, n_tokens, ids)`` for each document written below ``path``.

    ``place`` counts the ids before it in its file. With ``digest``, ``ids`` is replaced by
    ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    ranking = spark.read.parquet(f"{path}/ranking").orderBy("rank").toArrow().column("token").to_numpy().astype("<u4")
    shared = spark.sparkContext.broadcast(ranking)

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                before = 0
                for keys, counts, ranks in read_blocks(content.as_py()):
                    ids = shared.value[ranks]
                    ends = np.cumsum(counts.astype(np.int64))
                    starts = ends - counts
                    if digest:
                        raw = memoryview(ids.tobytes())
                        own = pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())
                    else:
                        own = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1:]), pa.int32()), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(keys)), pa.array(before + starts), pa.array(keys), pa.array(counts.astype(np.int64)), own],
                        ["file", "place", "key", "n_tokens", "ids_crc32" if digest else "ids"])
                    before += int(ends[-1])

    kind = "ids_crc32 long" if digest else "ids array<int>"
    files = spark.read.format("binaryFile").load(f"{path}/ids").select("path", "content")
    return files.mapInArrow(read, f"file string, place long, key long, n_tokens long, {kind}")


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``, the ids of all documents before one, to what ``read_tokens`` returns.

    Only the totals of the files are put in order, one row for each."""
    rows = stored(documents, "token-rows")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    return rows.join(totals, "file").withColumn("start", F.col("earlier") + F.col("place")).drop("earlier")
