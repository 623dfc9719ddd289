"""Repairs the order of speakers in conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and assistant
turns in alternation. Each turn can be kept, given another speaker or deleted, and empty
turns can be inserted. What the rest of a conversation costs depends only on who spoke last,
so it is a vector of four numbers. Less its least number, only few different vectors occur.
For each of them, and each block of ``BLOCK`` turns, a table holds the vector before the
block. So costs are carried from a conversation's end to its start by one lookup a block; on
the way back, each block is expanded from its end, and the edits are read off from its start,
the first letter in the alphabet where several are cheapest.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.llm.blocks import blocks
from gridcast.llm.storage import sized, stored

#: Turns that one lookup covers.
BLOCK = 4
#: Costs of edits, and of a truncated turn that stays.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Who spoke last: nobody, the system, the user or the assistant. For each speaker, what follows what.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {NOBODY: SYSTEM}, "u": {NOBODY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of ending a conversation after each speaker: what is missing is inserted.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns are told apart by the initial of their speaker and by whether they are cut off. ``GONE`` must be deleted.
INITIALS = ["s", "u", "a", ""]
GONE = 2 * len(INITIALS)
SYMBOLS = GONE + 1
WHITE = r"[\x20\x09-\x0D]"


def appended(last: int) -> int | None:
    """Who speaks in an inserted turn."""
    return NEXT["u"].get(last, NEXT["a"].get(last))


def before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """The costs before a turn, from those after it."""
    costs = [DELETE + c for c in after]
    if symbol != GONE:
        initial, cut = INITIALS[symbol // 2], TRUNCATED * (symbol % 2)
        for last in range(4):
            if (kept := NEXT.get(initial, {}).get(last)) is not None:
                costs[last] = min(costs[last], cut + after[kept])
            costs[last] = min(costs[last], cut + REROLE + after[appended(last)])
    for _ in range(3):  # no more than three turns are ever inserted in a row
        costs = [min(c, INSERT + costs[appended(last)]) for last, c in enumerate(costs)]
    return tuple(costs)


def reduced(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1)
def tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All vectors that occur, and the vector before each block for each one after it.

    A block's number has its last turn as the highest digit."""
    vectors, number, steps = [END], {END: 0}, []
    for vector in vectors:
        row = []
        for symbol in range(SYMBOLS):
            found = reduced(before(vector, symbol))
            if found not in number:
                number[found] = len(vectors)
                vectors.append(found)
            row.append(number[found])
        steps.append(row)
    step, table = np.array(steps), np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        table = step[table].reshape(len(vectors), -1)
    return vectors, table


@lru_cache(maxsize=1 << 16)
def edits(symbols: tuple[int, ...], after: int, last: int) -> tuple[list[tuple[int, str, str | None]], int]:
    """The cheapest edits of a block's turns, given the vector after it and who spoke before it.

    An edit is ``(turn, letter, new speaker)``; the turn is -1 for an insertion. Also returns
    who spoke last."""
    vectors, _ = tables()
    behind, ahead = [vectors[after]], []
    for symbol in reversed(symbols):
        ahead.append(before(behind[-1], symbol))
        behind.append(reduced(ahead[-1]))
    found = []
    for turn, (symbol, here, rest) in enumerate(zip(symbols, reversed(ahead), reversed(behind[:-1]))):
        cut = TRUNCATED * (symbol % 2)
        while True:
            if here[last] == DELETE + rest[last]:
                found.append((turn, "D", None))
                break
            follower = appended(last)
            if here[last] == INSERT + here[follower]:
                last = follower
                found.append((-1, "I", ROLES[last]))
                continue
            kept = NEXT.get(INITIALS[symbol // 2], {}).get(last)
            if kept is not None and here[last] == cut + rest[kept]:
                last = kept
                found.append((turn, "K", None))
            else:
                last = follower
                found.append((turn, "R", ROLES[last]))
            break
    return found, last


def faults(rows: DataFrame) -> DataFrame:
    """Equal turns of ``(conv, turn, role, text)`` as one row with their number and first fault.

    Only texts that occur at several turns are looked up again, and they are few."""
    runs = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    runs = stored(runs.withColumn("mark", F.unhex(F.md5("text"))), "turns")
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    again = runs.groupBy("conv", "role", "mark").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = sized(stored(again, "repeated-turns")).withColumnsRenamed({"conv": "_conv", "role": "_role", "mark": "_mark"})
    found = runs.join(again, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("mark") == F.col("_mark")), "left")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("first") != place, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{WHITE}*\z"), "truncated"))
    return found.select("conv", "turn", "role", "text", "copies", fault.alias("fault"))


def symbol_of(role: str, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return GONE
    return 2 * INITIALS.index(role[:1] if role[:1] in NEXT else "") + (fault == "truncated")


def repaired(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(conv, place, edit, copies, turn, was, role, text, fault)``: every edit of every conversation.

    ``edit`` is K for a turn that stays, R for one with another ``role`` than it ``was``, D for
    a deleted one and I for an inserted one, which has an empty text. Blank turns and those
    whose role and text came earlier are always deleted. ``place`` counts a conversation's
    edits; its rows lie together and in order. Equal turns share a row, whose first copy has
    the ``fault`` (blank, duplicate, truncated or null) and the edit; the others are deleted.

    Turns are in ascending order, null first, and by role and text where they are equal. A
    null role or text counts as one space; rows with a null conversation belong together.
    Copies are counted before the shuffle. A conversation then passes through one task, a
    batch at a time, however long it is. Other columns are ignored."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"),
                        F.coalesce(text_col, F.lit(" ")).alias("text"))
    backward = faults(rows).repartition("conv").sortWithinPartitions("conv", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
    carried = T.StructType([*backward.schema.fields, T.StructField("left", T.LongType()), T.StructField("symbol", T.IntegerType()),
                            T.StructField("after", T.IntegerType())])

    def carry(batches):
        """Adds to each turn the vector after its block, from the conversations' ends on."""
        _, table = tables()
        current, left, vector, block = object(), 0, 0, 0
        for batch in batches:
            symbols = list(map(symbol_of, batch.column("role").to_pylist(), batch.column("fault").to_pylist()))
            lefts, vectors = [], []
            for conv, symbol in zip(batch.column("conv").to_pylist(), symbols):
                if conv != current:
                    current, left, vector, block = conv, 0, 0, 0
                elif left % BLOCK == 0:
                    vector, block = int(table[vector, block]), 0
                lefts.append(left)
                vectors.append(vector)
                block, left = block * SYMBOLS + symbol, left + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lefts, pa.int64()), pa.array(symbols, pa.int32()), pa.array(vectors, pa.int32())],
                                             carried.names)

    # A conversation stays in its partition, so that sorting it the other way needs no shuffle.
    forward = backward.mapInArrow(carry, carried).sortWithinPartitions("conv", F.desc("left"))
    kind = {f.name: f for f in forward.schema.fields}
    out = T.StructType([kind["conv"], T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()), kind["copies"], kind["turn"],
                        T.StructField("was", T.StringType()), kind["role"], kind["text"], kind["fault"]])

    def edit(batches):
        """Reads off the edits of all blocks that are complete; the rest waits for more rows."""
        place, last, rest = 0, NOBODY, None
        for batch in batches:
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            left, symbols, after = (batch.column(c).to_pylist() for c in ("left", "symbol", "after"))
            start, near, source, letters, roles, places = 0, [], [], [], [], []
            while start < len(left) and (stop := start + left[start] % BLOCK + 1) <= len(left):
                found, last = edits(tuple(symbols[start:stop]), after[start], last)
                ended = left[stop - 1] == 0
                for turn, letter, role in found + (closing(last) if ended else []):
                    near.append(start)
                    source.append(None if letter == "I" else start + turn)
                    letters.append(letter)
                    roles.append(role)
                    places.append(place)
                    place += 1
                if ended:
                    place, last = 0, NOBODY
                start = stop
            rest = batch.slice(start)
            own = batch.take(pa.array(source, pa.int64()))
            was, letter = own.column("role"), pa.array(letters, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv").take(pa.array(near, pa.int64())), pa.array(places, pa.int64()), letter, pc.fill_null(own.column("copies"), 1),
                 own.column("turn"), was, pc.coalesce(pa.array(roles, pa.string()), was), pc.fill_null(own.column("text"), ""),
                 own.column("fault")], out.names)

    return forward.mapInArrow(edit, out)


def closing(last: int) -> list[tuple[int, str, str | None]]:
    """The turns missing at a conversation's end."""
    return [(-1, "I", ROLES[r]) for r in {SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT]}.get(last, [])]


class Summary:
    """Adds up the edits of one conversation."""

    def __init__(self):
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.cost, self.letters, self.text, self.lines = 0, [], hashlib.sha256(), 0
        self.initial, self.turns, self.first, self.turn = None, 0, None, None

    def add(self, letter: str, copies: int, turn: int | None, was: str | None, role: str, text: str, fault: str | None) -> None:
        self.letters.append(letter + "D" * (copies - 1))
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter] + DELETE * (copies - 1)
        if letter != "D":
            self.text.update((("\n" if self.lines else "") + role + ":" + text).encode())
            self.lines += 1
            self.cost += TRUNCATED * (fault == "truncated")
        if letter == "I":
            return
        if fault:
            self.counts[fault] += 1
        self.counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        if self.initial is not None:
            self.counts["illegal"] += self.initial + was[:1] not in ("su", "ua", "au")
        self.initial = was[:1]
        self.counts["illegal"] += copies - 1
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.cost, "".join(self.letters), self.text.hexdigest()


SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def summaries(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired``, whose rows must still lie as they came.

    ``gaps`` counts the turns missing between the first and the last, the next columns the
    faults, ``illegal`` the neighbours out of turn, and ``cost`` what the edits cost. ``audit``
    has the letters of all edits in order, and ``repaired_sha256`` the digest of the lines
    ``role:text`` of the repaired conversation."""
    conv = edited.schema["conv"]
    schema = T.StructType([conv, *[T.StructField(c, T.LongType()) for c in SUMMARY], T.StructField("audit", T.StringType()),
                           T.StructField("repaired_sha256", T.StringType())])
    columns = ["edit", "copies", "turn", "was", "role", "text", "fault"]

    def add_up(batches):
        summary, current = None, None
        for batch in blocks(batches, "text"):
            done = []
            for conv, place, *row in zip(*(batch.column(c).to_pylist() for c in ("conv", "place", *columns))):
                if place == 0:
                    if summary:
                        done.append((current, *summary.row()))
                    summary, current = Summary(), conv
                summary.add(*row)
            yield from batch_of(done)
        if summary:
            yield from batch_of([(current, *summary.row())])

    arrow = {f.name: f for f in to_arrow_schema(schema)}

    def batch_of(done: list[tuple]):
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, arrow[n].type) for n, c in zip(schema.names, zip(*done))], schema.names)

    return edited.mapInArrow(add_up, schema)
