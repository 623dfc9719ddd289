import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from gridcast.llm import pieces


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def paths(lattices, word):
    """All segmentations of a known word with their probabilities."""
    out = []

    def follow(node, ids, p):
        if node < 0:
            out.append((tuple(ids), p))
            return
        ends = np.append(lattices.nodes, len(lattices.share))
        for arc in range(ends[node], ends[node + 1]):
            follow(int(lattices.target[arc]), [*ids, int(lattices.piece[arc])], p * lattices.share[arc])

    follow(int(lattices.first[lattices.words[word]]), [], 1.0)
    return out


def test_samples_are_drawn_without_replacement(model):
    lattices, n = pieces.Lattices(pieces.Pieces(model, 1.0)), 5000
    keys = np.random.default_rng(1).integers(0, 2**63, n).astype(np.uint64)
    found = pieces.sample_block(lattices, ["the cat"] * n, keys, 2)
    chance = {a + b: p * q for a, p in paths(lattices, "▁the") for b, q in paths(lattices, "▁cat")}
    assert sum(chance.values()) == pytest.approx(1)
    second = {s: sum(q * p / (1 - q) for o, q in chance.items() if o != s) for s, p in chance.items()}
    for number, expected in ((1, chance), (2, second)):
        seen = Counter(tuple(x[2]) for x in found if x[1] == number)
        assert all(abs(seen[s] / n - p) < 0.03 for s, p in expected.items())
    of_text = defaultdict(set)
    for text, _, ids, log_prob, _ in found:
        of_text[text].add(tuple(ids))
        assert log_prob == pytest.approx(math.log(chance[tuple(ids)]))
    assert all(len(own) == 2 for own in of_text.values())
    # Weighted by their inclusion probabilities, the samples stand for all segmentations.
    assert sum(math.exp(x[3]) / x[4] for x in found) / n == pytest.approx(1, abs=0.05)


def test_texts_come_back_and_reruns_agree(spark, documents, no_documents, model):
    out = pieces.sampled(documents, "doc_id", "text", model, 3)
    rows = out.withColumn("back", pieces.decoded(out, "ids", model)).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    assert {r["id"] for r in rows} == set(texts) and all(r["back"] == texts[r["id"]] for r in rows)
    assert max(Counter((r["id"], tuple(r["ids"])) for r in rows).values()) == 1
    again = pieces.sampled(documents.repartition(5), "doc_id", "text", model, 3).collect()
    assert {(r["id"], r["sample"]): r["ids"] for r in again} == {(r["id"], r["sample"]): r["ids"] for r in rows}
    assert pieces.sampled(no_documents, "doc_id", "text", model, 3).count() == 0


def test_forgetting_words_changes_no_sample(monkeypatch):
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    texts = [[f"word{i} and the others{i * j} came" for j in range(20)] for i in range(12)]
    found = []
    for limit in (96 << 20, 0):
        monkeypatch.setattr(pieces, "MEMORY_BYTES", limit)
        lattices = pieces.Lattices(pieces.Pieces(model, 1.0))
        found.append([(t, n, ids.tolist()) for own in texts for t, n, ids, *_ in pieces.sample_block(lattices, own, np.arange(20, dtype=np.uint64), 2)])
    assert found[0] == found[1]
