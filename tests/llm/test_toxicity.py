import numpy as np

from gridcast.llm import toxicity as tx


def made_up(n, seed):
    """Made-up texts; a third hold one of two marker words and are labelled 1."""
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(n):
        words = [f"word{rng.integers(400)}" for _ in range(rng.integers(5, 60))]
        labels.append(int(i % 3 == 0))
        if labels[-1]:
            words.insert(int(rng.integers(len(words))), ["grumbleton,", "Snarkwort"][int(rng.integers(2))])
        texts.append(" ".join(words))
    return texts, labels


def test_held_out_texts_are_told_apart():
    model = tx.train(*made_up(900, 1))
    texts, labels = made_up(300, 2)
    right = (tx.probabilities(model, texts) >= 0.5) == np.array(labels)
    assert right.mean() > 0.97
    # A new form of a known word is recognised by its beginning.
    assert tx.probabilities(model, ["word1 word2 grumbletons word3 word4"])[0] > tx.probabilities(model, ["word1 word2 word5 word3 word4"])[0]


def test_one_label_or_none():
    assert tx.probabilities(tx.train([], []), ["a", None])[0] < 0.5
    assert tx.probabilities(tx.train(["a", "b"], [1, 1]), ["c"])[0] > 0.5
