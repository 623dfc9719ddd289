"""Which tokens of one vocabulary cover the same bytes as which tokens of another.

Both tokenizers encode each whole text. Where tokens of both end at the same byte and the
next ones both begin with a space, the text is cut into windows. Most windows are single
words that occur again and again, so a window's alignment is worked out once for its two
tuples of ids and then looked up.

A *link* is a pair of tokens that share a byte. How many documents hold a pair of ids linked
is counted over the whole corpus; each block of documents sends a pair just once.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.blocks import WordIndex, blocks, free_memory, worker_memo
from gridcast.llm.storage import stored

#: Windows whose alignments a task remembers before it starts afresh.
MEMORY_WINDOWS = 200_000
#: Characters of a long text that are encoded at once.
PART_CHARS = 200_000
#: Links that one block of documents holds; a longer document stands alone.
BLOCK_LINKS = 1_500_000
#: A space between two words. No token of either kind goes on after a word and into the next space.
WORD_GAP = re.compile(r"(?<=\w) (?=\w)")


def parts_of(text: str, limit: int = PART_CHARS) -> Iterator[str]:
    """Cuts a long text at spaces between words, which are left out.

    Both tokenizers begin a text with a space, so the parts' tokens are those of the text."""
    start = 0
    while len(text) - start > limit:
        gap = WORD_GAP.search(text, start + limit)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.end()
    yield text[start:]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 and up in turn."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Side:
    """One vocabulary: the bytes behind each id, their number, and whether they begin with a space."""

    def __init__(self, spelling: list[bytes]):
        self.spelling = spelling
        self.size = np.array([len(s) for s in spelling], dtype=np.int64)
        self.spaced = np.array([s.startswith(b" ") for s in spelling])

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelling.__getitem__, ids))


#: How byte-level vocabularies cut a text before they merge letters.
BYTE_LEVEL_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers:
    """A byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor

        file = json.loads(a_json)
        names = {token["id"]: token["content"] for token in file["added_tokens"]} | {i: name for name, i in file["model"]["vocab"].items()}
        letters = byte_letters()
        self.a = Side([bytes(letters.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)])
        self.encode_a = merged_by_rank(file, self.a) or merged_in_order(a_json)
        self.b_encoder = SentencePieceProcessor(model_proto=b_model)
        pieces = range(self.b_encoder.get_piece_size())
        self.b = Side([bytes([int(name[1:-1], 16)]) if self.b_encoder.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in zip(pieces, map(self.b_encoder.id_to_piece, pieces))])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return self.encode_a([" " + t for t in texts]), self.b_encoder.encode(texts, num_threads=1)


def merged_in_order(a_json: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes with any vocabulary of the tokenizers library."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(a_json)
    encoder.encode_special_tokens = True
    return lambda texts: [e.ids for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]


def merged_by_rank(file: dict, side: Side) -> Callable[[list[str]], list[list[int]]] | None:
    """Encodes several times faster, if the vocabulary's ids follow the order of its merges."""
    import tiktoken

    vocab, before = file["model"]["vocab"], file["pre_tokenizer"] or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    made = [vocab[left + right] for left, right in merges]
    if file["normalizer"] or before.get("type") != "ByteLevel" or not before.get("use_regex") or before.get("add_prefix_space") \
            or made != sorted(made) or len(made) + 256 != len(set(vocab.values()) - {t["id"] for t in file["added_tokens"]}):
        return None
    ranks = {side.spelling[i]: i for i in (*map(vocab.__getitem__, byte_letters()), *made)}
    encode = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_CUTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda texts: list(map(encode, texts))


class Windows(WordIndex):
    """Numbers windows by their ids and remembers the alignment of each.

    ``groups`` has the ids of a window as text, each group behind a semicolon; ``pairs`` has
    the linked ids, each pair as one number."""

    def __init__(self, tokenizers: Tokenizers):
        super().__init__()
        self.a, self.b = tokenizers.a, tokenizers.b
        kinds = [(len(self.a.size), ";"), (len(self.a.size), ","), (len(self.b.size), "|"), (len(self.b.size), ",")]
        self.names = [mark + str(i) for size, mark in kinds for i in range(size)]
        self.groups: list[str] = []
        self.pairs, self.upto = array("q"), array("q", [0])

    def learn(self) -> None:
        """Aligns the windows met for the first time, all in one pass.

        Tokens of both sides that share a byte share just one stretch between ends of tokens."""
        if not self.new:
            return
        a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in zip(*self.new))
        a_end, b_end = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        stops = a_end[np.cumsum([len(ids) // 4 for ids, _ in self.new]) - 1]
        ends = np.union1d(a_end, b_end)
        pairs = a[np.searchsorted(a_end, ends)] * len(self.b.size) + b[np.searchsorted(b_end, ends)]
        upto = np.searchsorted(ends, stops) + 1 + self.upto[-1]
        self.pairs.frombytes(pairs.tobytes())
        self.upto.frombytes(upto.tobytes())
        # In a group, the ids of A come before those of B.
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        a_first, b_first = np.diff(a_group, prepend=-1) > 0, np.diff(b_group, prepend=-1) > 0
        code = np.concatenate([np.where(a_first, a, a + len(self.a.size)), 2 * len(self.a.size) + np.where(b_first, b, b + len(self.b.size))])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        text = list(map(self.names.__getitem__, code[order].tolist()))
        cuts = (np.searchsorted(a_end, stops) + np.searchsorted(b_end, stops) + 2).tolist()
        self.groups += ["".join(text[start:stop]) for start, stop in zip([0, *cuts], cuts)]
        self.new = []

    def links(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of all given windows in turn, and their numbers."""
        upto = np.frombuffer(self.upto, np.int64)
        start, size = upto[windows], upto[windows + 1] - upto[windows]
        ends = np.cumsum(size)
        at = np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        return np.frombuffer(self.pairs, np.int64)[at], size


#: What is known of a document before the corpus is counted.
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def measured(tokenizers: Tokenizers, windows: Windows, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Of each text: its measures, the digest of its groups, and its different pairs.

    The pairs come as (text and pair in one number, how often), in the order of the texts."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        for part in parts_of(text) if text else ():
            parts.append(part)
            owner.append(i)
    a, b = tokenizers.encode(parts) if parts else ([], [])
    changed = {i for i, part, x, y in zip(owner, parts, a, b)
               if not tokenizers.a.text(x) == tokenizers.b.text(y) == b" " + part.encode()}
    if changed:
        same = [k for k, i in enumerate(owner) if i not in changed]
        a, b, owner = ([x[k] for k in same] for x in (a, b, owner))
    numbers, digests = np.zeros((len(MEASURES), len(texts)), np.int64), [""] * len(texts)
    if not owner:
        return numbers, digests, np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_text, b_text = (np.repeat(owner, [len(x) for x in side]) for side in (a, b))
    a, b = (np.fromiter(chain.from_iterable(side), np.uint32, len(own)) for side, own in ((a, a_text), (b, b_text)))
    a_end, b_end = np.cumsum(tokenizers.a.size[a]), np.cumsum(tokenizers.b.size[b])
    mate = np.searchsorted(b_end, a_end)
    shared = np.flatnonzero(b_end[mate] == a_end)
    anchor = np.ones(len(shared), dtype=bool)
    anchor[:-1] = tokenizers.a.spaced[a[shared[:-1] + 1]] & tokenizers.b.spaced[b[mate[shared[:-1]] + 1]]
    a_stop = shared[anchor] + 1
    b_stop = mate[a_stop - 1] + 1
    a_ids, b_ids, at_a, at_b = a.tobytes(), b.tobytes(), (4 * a_stop).tolist(), (4 * b_stop).tolist()
    gc.disable()  # nothing here refers back to itself; looking for cycles would take much of the time
    found = np.fromiter((windows[a_ids[i:k], b_ids[j:m]] for i, k, j, m in zip([0, *at_a], at_a, [0, *at_b], at_b)), np.int64, len(at_a))
    windows.learn()
    gc.enable()
    window_text = a_text[a_stop - 1]
    pairs, size = windows.links(found)
    link_text = np.repeat(window_text, size)
    for row, own in zip(numbers, (a_text, b_text, a_text[shared], link_text)):
        row += np.bincount(own, minlength=len(texts))
    names, stops = found.tolist(), np.searchsorted(window_text, np.arange(len(texts) + 1)).tolist()
    for i, (start, stop) in enumerate(zip(stops, stops[1:])):
        if start < stop:
            digests[i] = hashlib.sha256("".join(map(windows.groups.__getitem__, names[start:stop]))[1:].encode()).hexdigest()
    kinds = len(tokenizers.a.size) * len(tokenizers.b.size)
    return numbers, digests, *np.unique(link_text * kinds + pairs, return_counts=True)


def aligned(docs: DataFrame, id_col: str, text_col: str, a_json: str, b_model: bytes) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row.

    ``n_a`` and ``n_b`` are the tokens of the byte-level tokenizer ``a_json`` and of the
    SentencePiece model ``b_model`` for a space and the text; strings of special tokens are
    plain text. ``n_groups`` counts the stretches between bytes where tokens of both end, and
    ``groups_sha256`` is the digest of their ids, written ``a,a|b;a|b,b``. ``n_links`` counts
    the pairs of tokens that share a byte; ``count_sum`` adds up how many rows hold each
    pair's ids linked, and ``n_best`` counts the pairs that no other partner of their A id beats.

    A null or empty text, or one that a tokenizer doesn't give back byte by byte, has no
    tokens: all numbers are 0 and the digest is empty. Rows with equal ids stay apart, and
    each counts. Other columns are ignored."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((a_json, b_model))
    name = hashlib.sha256(a_json.encode() + b_model).hexdigest()
    probe = Tokenizers(a_json, b_model)
    kinds_a, kinds_b = len(probe.a.size), len(probe.b.size)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    held_type = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("id", T.ArrayType(id_type))]
        + [T.StructField(m, T.ArrayType(T.LongType())) for m in MEASURES]
        + [T.StructField("groups_sha256", T.ArrayType(T.StringType()))]
        + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("pair", "docs")]
        + [T.StructField(c, T.BinaryType()) for c in ("kinds", "place", "times")])

    def hold(batches):
        tokenizers = worker_memo(f"tokenizers_{name}", lambda: Tokenizers(*shared.value))
        windows, number, waiting, links = Windows(tokenizers), TaskContext.get().partitionId() << 32, [], 0
        for part in blocks(batches, "text", 1 << 20):
            if len(windows) > MEMORY_WINDOWS:
                windows = Windows(tokenizers)
            own = measured(tokenizers, windows, part.column("text").to_pylist())
            if waiting and links + len(own[2]) > BLOCK_LINKS:
                yield block_of(number, waiting)
                number, waiting, links = number + 1, [], 0
            waiting.append((part.column("id"), *own))
            links += len(own[2])
        if waiting:
            yield block_of(number, waiting)
        del windows, waiting
        free_memory()

    def block_of(number: int, waiting: list[tuple]) -> pa.RecordBatch:
        ids, numbers, digests, keys, times = zip(*waiting)
        kinds = np.concatenate([np.bincount(k // (kinds_a * kinds_b), minlength=len(i)) for k, i in zip(keys, ids)])
        pair, place = np.unique(np.concatenate(keys) % (kinds_a * kinds_b), return_inverse=True)
        lists = [pa.concat_arrays(ids), *map(pa.array, np.concatenate(numbers, axis=1)), pa.array(chain.from_iterable(digests), pa.string()),
                 pa.array(pair), pa.array(np.bincount(place, minlength=len(pair)))]
        packed = [kinds, place, np.concatenate(times)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
             *[pa.array([x.astype(np.uint32).tobytes()], pa.binary()) for x in packed]], held_type.names)

    held = stored(rows.mapInArrow(hold, held_type), "alignments")
    seen = held.select("block", F.inline(F.arrays_zip("pair", "docs")))
    counts = seen.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.floor(F.col("pair") / kinds_b))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    ranked = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = seen.select(F.col("block").alias("to"), "pair").join(ranked, "pair")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        block = {c: left.column(c)[0] for c in left.column_names}
        kinds, place, times = (np.frombuffer(block[c].as_py(), np.uint32) for c in ("kinds", "place", "times"))
        order = np.argsort(right.column("pair").to_numpy())
        values = [right.column(c).to_numpy()[order].astype(np.int64) for c in ("best", "count")]
        ends = np.cumsum(kinds, dtype=np.int64)
        sums = []
        for value in values:
            upto = np.concatenate([[0], np.cumsum(value[place] * times)])
            sums.append(pa.array(upto[ends] - upto[ends - kinds]))
        return pa.table([*[block[c].values for c in ("id", *MEASURES)], *sums, block["groups_sha256"].values], names=out_type.names)

    out_type = T.StructType([T.StructField("id", id_type)] + [T.StructField(c, T.LongType()) for c in (*MEASURES, "n_best", "count_sum")]
                            + [T.StructField("groups_sha256", T.StringType())])
    return held.drop("pair", "docs").groupBy("block").cogroup(answers.groupBy("to")).applyInArrow(finish, out_type)
