"""Sampled segmentations of texts into SentencePiece pieces, and decoding.

A text's lattice holds all ways to spell it with the pieces of a vocabulary, each with a
probability. Its best ``k`` segmentations after adding Gumbel noise are ``k`` different
samples without replacement. They are found without listing the lattice's paths: a search
from the best path on keeps, for every set of paths that part from a known path at one
place, the largest perturbed score in it, and always opens the set with the largest.

No piece goes on after a space or line end, so lattices are built per word and shared by
all places where the word occurs.
"""

from __future__ import annotations

import gc
import math
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.blocks import WordIndex, blocks, free_memory, worker_memo

SPACE = "▁"
#: Letters, and all else but spaces and line ends.
LETTERS, OTHERS = r"[^\W\d_]", rf"(?:[\d_]|[^\w{SPACE}\n])"
#: Parts of a text that pieces never cross: words with the spaces before them, or in
#: vocabularies that don't mix letters with other signs in a piece, runs of one kind.
UNITS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
RUNS = re.compile(f"\n|{SPACE}*{LETTERS}+|{SPACE}*{OTHERS}+|{SPACE}+")
#: Bytes of lattices that a task remembers before it starts afresh, and those of a word beside its lattice.
MEMORY_BYTES, WORD_BYTES = 96 << 20, 200


class Pieces:
    """A vocabulary: ids and log weights of its pieces, and how to spell each id."""

    def __init__(self, model: bytes, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.known: dict[str, tuple[int, float]] = {}
        self.spelling: list[bytes] = []
        self.byte_ids = [0] * 256
        plain = []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelling.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.spelling.append(b"")
            else:
                self.spelling.append(piece.replace(SPACE, " ").encode())
                plain.append((piece, i, processor.get_score(i)))
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p, _, _ in plain):
            raise ValueError("the vocabulary has pieces that go on after a space or hold a line end")
        self.units = RUNS if all(len(RUNS.findall(p)) == 1 for p, _, _ in plain) else UNITS
        # Scores of merges only rank the pieces; frequencies fall about as the rank rises.
        ranks = all(s == int(s) and s <= 0 for _, _, s in plain)
        for piece, i, score in plain:
            weight = -math.log(2 + min(-score, len(plain))) if ranks else score
            self.known[piece] = (i, sharpness * weight)
        self.rare = min(w for _, w in self.known.values()) - 5.0
        self.tree()

    def tree(self) -> None:
        """The pieces as a tree of characters, in arrays that many places can walk at once.

        An edge is a node's number and a character in one integer, and ``leads`` to a
        node; ``ends`` has the piece that ends in a node, or -1."""
        number, edges = {"": 0}, []
        for depth in range(1, max(map(len, self.known)) + 1):
            for start in dict.fromkeys(p[:depth] for p in self.known if len(p) >= depth):
                edges.append((number[start[:-1]] << 21 | ord(start[-1]), start))
                number[start] = len(edges)
        order = sorted(range(len(edges)), key=lambda i: edges[i][0])
        self.edges = np.array([edges[i][0] for i in order], dtype=np.int64)
        self.leads = np.array(order, dtype=np.int64) + 1
        found = [self.known.get(start, (-1, 0.0)) for _, start in edges]
        self.ends = np.array([-1, *(i for i, _ in found)], dtype=np.int64)
        self.weights = np.array([0.0, *(w for _, w in found)])


class Lattices:
    """The lattices of words, as one table of nodes and one of arcs.

    A node is a place in a word. Its arcs are pieces that may follow, with the share of
    all ways to go on that begin with them; ``upto`` is the running sum of these shares."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.words = WordIndex()
        self.room = {"first": np.zeros(1 << 16, np.int32), "nodes": np.zeros(1 << 16, np.int32), "target": np.zeros(1 << 17, np.int32), "piece": np.zeros(1 << 17, np.int32),
                     "upto": np.zeros(1 << 17), "share": np.zeros(1 << 17)}
        self.first, self.nodes, self.target, self.piece, self.upto, self.share = (a[:0] for a in self.room.values())

    def forget(self) -> None:
        """Keeps the first half of all words, as frequent words come early."""
        keep = len(self.words) // 2
        self.words = WordIndex(islice(self.words.items(), keep))
        nodes = int(self.first[keep])
        arcs = int(self.nodes[nodes])
        for name, used in (("first", keep), ("nodes", nodes), ("target", arcs), ("piece", arcs), ("upto", arcs), ("share", arcs)):
            setattr(self, name, self.room[name][:used])

    def append(self, name: str, new: np.ndarray) -> None:
        """Adds to an array that has room to grow, so that adding little costs little."""
        used = len(getattr(self, name))
        while used + len(new) > len(self.room[name]):
            self.room[name] = np.concatenate([self.room[name], np.zeros_like(self.room[name])])
        self.room[name][used:used + len(new)] = new
        setattr(self, name, self.room[name][:used + len(new)])

    def held_bytes(self) -> int:
        return WORD_BYTES * len(self.words) + sum(getattr(self, name).nbytes for name in self.room)

    def add(self, words: list[str]) -> None:
        """Appends the lattices of new words."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(sizes)
        left = np.repeat(word_ends, sizes) - np.arange(len(chars))  # characters up to the word's end
        begin, length, piece, weight = self.arcs_from(chars, left)
        order = np.argsort(begin, kind="stable")
        begin, length, piece, weight = begin[order], length[order], piece[order], weight[order]
        # Ways to go on are summed up from the words' ends: first all last characters, then those before.
        ahead = left[begin]
        order = np.argsort(ahead.astype(np.uint16) if ahead.max() < 1 << 16 else ahead, kind="stable")
        rest, share = np.zeros(len(chars) + 1), np.zeros(len(begin))
        rest_of = begin + length
        last = ahead == length
        rest_of[last] = len(chars)  # always 0: nothing is left
        steps = np.concatenate([[0], np.cumsum(np.bincount(ahead)[1:])]).tolist()
        for start, end in zip(steps[:-1], steps[1:]):
            if start == end:
                continue
            arcs = order[start:end]
            own = begin[arcs]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            count = np.diff(first, append=end - start)
            ways = weight[arcs] + rest[rest_of[arcs]]
            top = np.maximum.reduceat(ways, first)
            ways = np.exp(ways - np.repeat(top, count))
            total = np.add.reduceat(ways, first)
            share[arcs] = ways / np.repeat(total, count)
            rest[own[first]] = top + np.log(total)
        first = np.flatnonzero(np.diff(begin, prepend=-1))
        upto = np.cumsum(share)
        upto -= np.repeat(upto[first] - share[first], np.diff(first, append=len(begin)))
        upto[np.append(first[1:], len(begin)) - 1] = 2.0
        node, arc = len(self.nodes), len(self.target)
        target = np.where(last, -1, node + begin + length)
        for name, new in (("first", node + word_ends - sizes), ("nodes", arc + first), ("target", target), ("piece", piece), ("upto", upto), ("share", share)):
            self.append(name, new)

    def arcs_from(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and weight of each piece that fits anywhere.

        A character without a piece is spelled in bytes; its number is negative here."""
        pieces = self.pieces
        at, node, found, depth = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64), [], 0
        alone = np.ones(len(chars), dtype=bool)
        while len(at):
            edge = node << 21 | chars[at + depth]
            place = np.minimum(np.searchsorted(pieces.edges, edge), len(pieces.edges) - 1)
            on = pieces.edges[place] == edge
            at, node = at[on], pieces.leads[place[on]]
            depth += 1
            whole = pieces.ends[node] >= 0
            found.append((at[whole], np.full(whole.sum(), depth), pieces.ends[node[whole]], pieces.weights[node[whole]]))
            if depth == 1:
                alone[at[whole]] = False
            more = left[at] > depth
            at, node = at[more], node[more]
        odd = np.flatnonzero(alone)
        found.append((odd, np.ones(len(odd), dtype=np.int64), -1 - chars[odd], np.full(len(odd), pieces.rare)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def starts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The first node of each word of all texts in turn, and the texts' numbers of words."""
        # Nothing here refers back to itself; looking for cycles would take much of the time.
        gc.disable()
        split, number, at, upto = self.pieces.units.findall, self.words.__getitem__, [], [0]
        for text in texts:
            if text:
                at += map(number, split(SPACE + text.replace(" ", SPACE)))
            upto.append(len(at))
        if self.words.new:
            self.add(self.words.new)
            self.words.new = []
        gc.enable()
        return self.first[np.array(at, dtype=np.int64)].astype(np.int64), np.diff(upto)


def uniform(key: np.ndarray, stream: int) -> np.ndarray:
    """A number in (0, 1) for each key, the same in every run."""
    x = key + np.uint64(stream * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def walk(lattices: Lattices, nodes: np.ndarray, keys: np.ndarray, stream: int) -> tuple[np.ndarray, np.ndarray]:
    """Samples a way from each node to its word's end: all arcs in turn, and their numbers."""
    moving, steps, who = np.arange(len(nodes)), [], []
    nodes = nodes.copy()
    while len(moving):
        draw = uniform(keys[moving] + np.uint64(len(steps) * 0xD1B54A32D192ED03 & (1 << 64) - 1), stream)
        arc = lattices.nodes[nodes[moving]]
        behind = np.flatnonzero(draw >= lattices.upto[arc])
        while len(behind):
            arc[behind] += 1
            behind = behind[draw[behind] >= lattices.upto[arc[behind]]]
        steps.append(arc)
        who.append(moving)
        nodes[moving] = lattices.target[arc]
        moving = moving[nodes[moving] >= 0]
    counts = np.bincount(np.concatenate(who), minlength=len(nodes)) if who else np.zeros(0, np.int64)
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), dtype=np.int64)
    for step, (arc, own) in enumerate(zip(steps, who)):
        out[first[own] + step] = arc
    return out, counts


def truncated(location: np.ndarray, most: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``location``, given that it stays below ``most``."""
    return location - np.log(np.exp(np.minimum(location - most, 700.0)) - np.log(draw))


class Sample:
    """One sampled path for each text of a block that has one.

    ``open`` is, for each arc, the largest perturbed score of all paths that part from
    this one there and weren't sampled yet; ``taken`` the arcs gone from that place before."""

    def __init__(self, texts, arcs, unit, ends, score, gone, most, keys, shares, stream):
        self.texts, self.arcs, self.unit, self.ends, self.most = texts, arcs, unit, ends, most
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        size = ends - self.starts
        with np.errstate(divide="ignore"):
            logs = np.log(shares[arcs])
            upto = np.cumsum(logs)
            before = upto - logs - np.repeat(upto[self.starts] - logs[self.starts], size)
            self.logp = np.add.reduceat(logs, self.starts)
            left = np.maximum(1.0 - shares[arcs], 0.0)
            left[left < 1e-12] = 0.0
            for i, (place, lost) in gone.items():
                left[self.starts[i] + place] = lost
            place = np.arange(len(arcs)) - np.repeat(self.starts, size)
            noise = uniform(np.repeat(keys[texts], size) + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F), stream)
            # Before the place where this path left an older one, the older one holds the open sets.
            location = np.where(place >= np.repeat(score, size), before + np.log(left), -np.inf)
            self.open = truncated(location, np.repeat(most, size), noise)
        self.taken: dict[tuple[int, int], list[int]] = {}


def sample_block(lattices: Lattices, texts: list[str | None], keys: np.ndarray, k: int) -> list[tuple]:
    """``(text, sample, ids, log probability, inclusion probability)`` for a block of texts."""
    if lattices.held_bytes() > MEMORY_BYTES:
        lattices.forget()
    start, sizes = lattices.starts(texts)
    results = [(i, 1, np.zeros(0, np.int64), 0.0, 1.0) for i in np.flatnonzero(sizes == 0)]
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return results
    first_unit = np.cumsum(sizes) - sizes
    place = np.arange(len(start)) - np.repeat(first_unit, sizes)
    unit_keys = np.repeat(keys, sizes) + place.astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB)
    arcs, counts = walk(lattices, start, unit_keys, 1)
    ends = np.cumsum(counts)[(first_unit + sizes)[filled] - 1]
    most = -np.log(-np.log(uniform(keys[filled], 2)))
    samples = [Sample(filled, arcs, np.repeat(np.arange(len(start)), counts), ends, np.zeros(len(filled), np.int64), {}, most,
                      keys, lattices.share, 3)]
    limit = np.full(len(texts), -np.inf)
    for number in range(1, k + 1):
        best, owner, at = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for s, sample in enumerate(samples):
            top = np.maximum.reduceat(sample.open, sample.starts)
            better = top > best[sample.texts]
            text = sample.texts[better]
            best[text], owner[text] = top[better], s
            hit = np.flatnonzero(sample.open == np.repeat(top, sample.ends - sample.starts))
            _, one = np.unique(np.searchsorted(sample.ends, hit, side="right"), return_index=True)
            at[text] = hit[one][better]
        limit = best
        open_texts = np.flatnonzero(best > -np.inf)
        if number == k or not len(open_texts):
            break
        samples.append(next_sample(lattices, samples, open_texts, owner, at, best, start, first_unit + sizes, unit_keys, keys, number))
    for number, sample in enumerate(samples, 1):
        ids, ends = piece_ids(lattices, sample.arcs, sample.ends)
        included = -np.expm1(-np.exp(np.minimum(sample.logp - limit[sample.texts], 700.0)))
        starts = np.concatenate([[0], ends[:-1]])
        results += [(int(t), number, ids[a:b], float(p), float(q)) for t, a, b, p, q in zip(sample.texts, starts, ends, sample.logp, included)]
    return results


def next_sample(lattices, samples, texts, owner, at, best, start, last_unit, unit_keys, keys, number) -> Sample:
    """Opens the best set of each text: same path up to a place, another arc there, a new way on."""
    stream = 10 * number
    draw = uniform(keys[texts], stream + 4)
    old, new_arc, gone, parted = [], [], {}, np.zeros(len(texts), np.int64)
    nodes, node_keys, per_text = [], [], []
    for i, text in enumerate(texts.tolist()):
        sample, place = samples[owner[text]], int(at[text])
        row = int(np.searchsorted(sample.texts, text))
        begin, passed = int(sample.starts[row]), sample.arcs[place]
        taken = sample.taken.pop((text, place), []) + [int(passed)]
        node = np.searchsorted(lattices.nodes, np.int32(passed), side="right") - 1
        end = lattices.nodes[node + 1] if node + 1 < len(lattices.nodes) else len(lattices.share)
        choices = [a for a in range(int(lattices.nodes[node]), int(end)) if a not in taken]
        upto = np.cumsum(lattices.share[choices])
        arc = choices[min(int(np.searchsorted(upto, draw[i] * upto[-1], side="right")), len(choices) - 1)]
        lost = max(float(upto[-1] - lattices.share[arc]), 0.0) if len(choices) > 1 else 0.0
        sample.open[place] = -np.inf
        old.append(sample.arcs[begin:place])
        new_arc.append(arc)
        parted[i] = place - begin
        gone[i] = (place - begin, lost)
        unit = int(sample.unit[place])
        follow = [int(lattices.target[arc])] if lattices.target[arc] >= 0 else []
        nodes += [np.array(follow, dtype=np.int64), start[unit + 1:last_unit[text]]]
        node_keys += [unit_keys[unit:unit + len(follow)], unit_keys[unit + 1:last_unit[text]]]
        per_text.append((unit, len(follow), taken, sample.unit[begin:place]))
    ways, counts = walk(lattices, np.concatenate(nodes), np.concatenate(node_keys), stream + 1)
    done = np.concatenate([[0], np.cumsum(counts)])
    arcs, units, walker = [], [], 0
    for i, text in enumerate(texts.tolist()):
        unit, follows, _, passed = per_text[i]
        count = follows + last_unit[text] - unit - 1
        arcs += [old[i], [new_arc[i]], ways[done[walker]:done[walker + count]]]
        units += [passed, [unit], np.repeat(np.arange(unit + 1 - follows, last_unit[text]), counts[walker:walker + count])]
        walker += count
    ends = np.cumsum([sum(map(len, arcs[j:j + 3])) for j in range(0, len(arcs), 3)])
    made = Sample(texts, np.concatenate(arcs).astype(np.int64), np.concatenate(units).astype(np.int64), ends, parted, gone,
                  best[texts], keys, lattices.share, stream + 3)
    for i, text in enumerate(texts.tolist()):
        made.taken[(text, int(made.starts[i] + parted[i]))] = per_text[i][2]
    return made


def piece_ids(lattices: Lattices, arcs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids along the arcs, with characters that have no piece spelled in bytes."""
    ids = lattices.piece[arcs]
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids, ends
    spelled = [[lattices.pieces.byte_ids[b] for b in chr(-1 - ids[i]).encode("utf-8", "surrogatepass")] for i in odd.tolist()]
    size = np.ones(len(ids), dtype=np.int64)
    size[odd] = [len(s) for s in spelled]
    upto = np.cumsum(size)
    out = np.repeat(ids, size)
    for i, own in zip(odd.tolist(), spelled):
        out[upto[i] - size[i]:upto[i]] = own
    return out, upto[ends - 1]


def pieces_of(model: bytes, sharpness: float) -> Pieces:
    """The vocabulary, which a worker keeps. Lattices go with their task, as later ones need the room."""
    return worker_memo(f"pieces_{hash((model, sharpness))}", lambda: Pieces(model, sharpness))


def sampled(docs: DataFrame, id_col: str, text_col: str, model: bytes, k: int, sharpness: float = 1.0, seed: int = 0,
            times_col: str | None = None) -> DataFrame:
    """``(id, sample, ids, log_prob, inclusion)``: up to ``k`` different segmentations per row.

    Samples are in the order of their perturbed scores. ``log_prob`` is the logarithm of a
    segmentation's probability, and ``inclusion`` the probability that it is among the
    samples, given the score of the best one left out. A larger ``sharpness`` favours
    frequent pieces. Random numbers follow from the seed and the row's id alone, so reruns
    agree, and rows with equal ids and texts get equal samples. A row that stands for several
    has their number, 1 or more, in ``times_col``, and gets up to ``k`` different samples for
    each of them. An empty or null text has one sample without ids; a text with fewer
    segmentations than asked for has only those."""
    times = F.lit(1) if times_col is None else F.col(times_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
                       times.cast("long").alias("times"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema["id"], T.StructField("sample", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("log_prob", T.DoubleType()), T.StructField("inclusion", T.DoubleType())])

    def run(batches):
        lattices = Lattices(pieces_of(shared.value, sharpness))
        for part in blocks(batches, "text", 1 << 20):
            for own, times in evenly_sampled(part):
                keys = own.column("key").to_numpy().view(np.uint64)
                text, number, ids, logp, included = zip(*sample_block(lattices, own.column("text").to_pylist(), keys, k * times))
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [own.column("id").take(pa.array(text, pa.int64())), pa.array(number, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
                     pa.array(logp, pa.float64()), pa.array(included, pa.float64())], schema.names)
        del lattices
        free_memory()

    return rows.mapInArrow(run, schema)


def evenly_sampled(part: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
    """The rows with equal ``times``, in smaller blocks the more samples each row gets."""
    times = part.column("times").to_numpy()
    for value in np.unique(times).tolist():
        rows = np.flatnonzero(times == value)
        for own in np.array_split(rows, min(value, len(rows))):
            yield part.take(pa.array(own)), value


def decoded(samples: DataFrame, ids_col: str, model: bytes):
    """A column with the text behind each list of ids; null for a null list.

    The exact text comes back, but for the sign that stands for a space, which becomes one."""
    shared = samples.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(lists):
        import pandas as pd

        spelling = pieces_of(shared.value, 1.0).spelling
        return pd.Series([None if ids is None else b"".join(map(spelling.__getitem__, ids)).decode("utf-8", "replace")[1:] for ids in lists],
                         dtype="object")

    return text(F.col(ids_col))
