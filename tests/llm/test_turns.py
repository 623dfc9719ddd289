"""Repair of made-up conversations, against a search for the cheapest edits."""

import hashlib
import heapq
import random

from gridcast.llm import turns

TURN = "conv_id long, turn int, role string, text string, place string, fault int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """``(cost, letters, lines)`` by opening the cheapest and first state in turn."""
    faults, heap, done = faults_of(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, letters, lines
        new = FOLLOWS[last]
        heapq.heappush(heap, (cost + 2, letters + "I", i, new, (*lines, FULL[new] + ":")))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, lines))
        if faults[i] not in ("blank", "duplicate"):
            cut = faults[i] == "truncated"
            if role[:1] == new or (role[:1], last) == ("s", ""):
                heapq.heappush(heap, (cost + cut, letters + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
            heapq.heappush(heap, (cost + cut + 2, letters + "R", i + 1, new, (*lines, f"{FULL[new]}:{text}")))


def test_equals_search(spark):
    draw = random.Random(5)
    rows = [(conv, draw.choice([None, *range(12)]), draw.choice(["system", "user", "assistant", "tool", None, ""]),
             draw.choice(["Yes.", "No", "", None, "Why?", f"Text {draw.random()}."]), "x", 1)
            for conv in range(300) for _ in range(draw.randrange(1, 15))]
    found = turns.summaries(turns.repaired(spark.createDataFrame(rows, TURN), "conv_id", "turn", "role", "text")).collect()
    assert len(found) == 300
    for row in found:
        own = sorted([(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, *_ in rows if c == row.conv],
                     key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        cost, letters, lines = cheapest(own)
        faults, numbers = faults_of(own), {t for t, *_ in own if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert tuple(row) == (
            row.conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_are_listed_in_order(spark):
    rows = [(1, 0, "user", "Hello.", None, None), (1, 1, "user", "Are you there?", None, None), (1, 1, "user", "Are you there?", None, None),
            (1, 2, "assistant", "Yes.", None, None)]
    found = turns.repaired(spark.createDataFrame(rows, TURN), "conv_id", "turn", "role", "text").orderBy("place")
    assert [(r.edit, r.copies, r.role, r.text) for r in found.collect()] == [
        ("K", 1, "user", "Hello."), ("I", 1, "assistant", ""), ("K", 2, "user", "Are you there?"), ("K", 1, "assistant", "Yes.")]


def test_one_conversation_with_most_rows(spark):
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, id, 0) conv_id", "cast(id as int) turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                          "concat('Turn ', id, '.') text")
    found = turns.summaries(turns.repaired(rows, "conv_id", "turn", "role", "text"))
    assert found.count() == 20_000
    assert len(found.where("conv = 0").first()["audit"]) >= 40_000


def test_empty_table(spark):
    assert turns.summaries(turns.repaired(spark.createDataFrame([], TURN), "conv_id", "turn", "role", "text")).count() == 0
