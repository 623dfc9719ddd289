"""Alignment of two vocabularies' tokens, against a plain count over byte spans."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest

from gridcast.llm import alignment

COLUMNS = ["id", *alignment.MEASURES, "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def by_spans(rows, tokenizers):
    """Every pair of overlapping spans, found by comparing a text's tokens one by one."""
    found = []
    for key, text in rows:
        (a,), (b,) = tokenizers.encode([text]) if text else ([[]], [[]])
        if not tokenizers.a.text(a) == tokenizers.b.text(b) == (b" " + text.encode() if text else b""):
            a = b = []
        ends = [[len(side.text(ids[:i])) for i in range(len(ids) + 1)] for side, ids in ((tokenizers.a, a), (tokenizers.b, b))]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [",".join(str(t) for t, end in zip(a, ends[0][1:]) if low < end <= high) + "|"
                  + ",".join(str(t) for t, end in zip(b, ends[1][1:]) if low < end <= high) for low, high in zip(cuts, cuts[1:])]
        found.append((key, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    held = Counter(pair for row in found for pair in set(row[4]))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    return sorted((*row[:4], len(row[4]), sum(held[p] == most[p[0]] for p in row[4]), sum(held[p] for p in row[4]), row[5]) for row in found)


def test_equals_comparison_of_spans(spark, files):
    texts = ["the quick brown fox", "the quick brown fox", "The Quickest  brown\tfoxes\n\njump ", None, "", " ", "<|endoftext|> <s> </s>", "Größe 😀 naïve",
             "a▁b", "x" * 300, "don't we'll 12345 3.14", "\r\n\x00 end"]
    rows = [(i % 9, t, "other") for i, t in enumerate(texts)]
    found = alignment.aligned(spark.createDataFrame(rows, "doc_id int, text string, pair string").repartition(3), "doc_id", "text", *files)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == by_spans([r[:2] for r in rows], alignment.Tokenizers(*files))


def test_whole_texts_and_small_blocks(spark, files, documents, no_documents, monkeypatch):
    whole = sorted(map(tuple, alignment.aligned(documents, "doc_id", "text", *files).collect()))
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 10)
    monkeypatch.setattr(alignment, "MEMORY_WINDOWS", 5)
    assert sorted(map(tuple, alignment.aligned(documents, "doc_id", "text", *files).collect())) == whole
    assert alignment.aligned(no_documents, "doc_id", "text", *files).count() == 0


def test_long_texts_are_cut_where_no_token_reaches_across(files):
    text = "Some words, and  more 12 things\nhere and there. " * 40
    parts = list(alignment.parts_of(text, 50))
    assert len(parts) > 10 and " ".join(parts) == text
    tokenizers = alignment.Tokenizers(*files)
    for whole, cut in zip(tokenizers.encode([text]), tokenizers.encode(parts)):
        assert whole[0] == [i for ids in cut for i in ids]


def test_both_ways_to_encode_agree(files, documents):
    texts = [" " + r.text for r in documents.collect() if r.text] + [" <|endoftext|>it's  a\u00a0b\r\n\t½ Ⅷ ١٢ e\u0301 한국어 \x1c x", "  \n \n  y  "]
    fast = alignment.Tokenizers(*files).encode_a
    assert fast.__qualname__.startswith("merged_by_rank")
    assert fast(texts) == alignment.merged_in_order(files[0])(texts)
