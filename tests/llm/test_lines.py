import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import lines

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=7)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(WORDS, WORDS)
def test_lines_meet_exactly_when_one_edit_apart(a, b):
    near = distance(a, b) <= 1
    assert lines.within_one_edit(a, b) == near
    va, vb = lines.variants(a).tolist(), lines.variants(b).tolist()
    meet = va[0] in vb or vb[0] in va or any(x == y for x, y in zip(va[1:], vb[1:]))
    assert meet == near
    if near:
        assert set(lines.halves(a)) & set(lines.halves(b))


def test_earliest_line_stays(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(80):
        own = []
        for _ in range(rng.randrange(0, 5)):
            words = [f"w{rng.randrange(4)}" for _ in range(rng.randrange(3, 8))]
            own.append(" ".join(words))
        texts.append("\n".join(own) if own else rng.choice([None, "", " \n "]))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: r["lines"] for r in lines.repeated_lines(docs, "id", "text").collect()}
    seen, expected = [], {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = line.encode().split()
            if words:
                edits = 1 if len(words) >= lines.MIN_WORDS else 0
                if any(distance(words, other) <= edits for other in seen if edits == 0 or len(other) >= lines.MIN_WORDS):
                    expected.setdefault(i, []).append(n)
                seen.append(words)
    assert got == expected and expected


def test_exact_repeats_go_however_short(spark):
    # Made-up texts, one of them in a script without spaces.
    texts = ["Read more\n\n今日は天気がいいです\nshare this page", "read  more\n\nshare that page", "今日は天気がいいです\n \nnew"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    out = {r["row"]["id"]: (r["kept_text"], r["dropped_lines"]) for r in lines.without_repeated_lines(docs, "id", "text").collect()}
    assert out == {0: (texts[0], 0), 1: ("\nshare that page", 1), 2: (" \nnew", 1)}


def test_rows_and_odd_columns_stay(documents, no_documents):
    out = {r["row"]["doc_id"]: r for r in lines.without_repeated_lines(documents, "doc_id", "text").collect()}
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert len(out) == len(texts)
    assert out[0]["kept_text"] == texts[0] and out[1]["kept_text"] == "" and out[10]["dropped_lines"] == 1
    assert out[2]["kept_text"] == "another line of text that stays here"
    assert all(out[i]["kept_text"] == texts[i] for i in range(3, 10))
    assert lines.without_repeated_lines(no_documents, "doc_id", "text").count() == 0
