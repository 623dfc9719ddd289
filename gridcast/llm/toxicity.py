"""Toxic texts, found by a small convolutional network over hashed words.

A word's vector is the sum of those of its hashed spelling and its hashed beginnings, so
unseen forms of a known stem are recognised. Filters of several widths run over the words
of a text, and of each filter only its strongest answer counts. The network is trained
with numpy on a bounded sample of labelled texts; the decision threshold is set for each
language on texts kept from training. Scoring runs over whole texts in Spark.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.blocks import blocks

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 17, 12, 8, (1, 2, 3)
#: Lengths of the beginnings that count besides the whole word.
STEMS = (4, 5)
FEATURES = 1 + len(STEMS)
PADDING = max(WIDTHS) - 1

#: Texts of the rarer kind with which a language's own threshold weighs as much as the common one.
STEADY = 20

#: Frequent function words, by which a text's language is told from the text alone.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as on be by this are from at an",
    "fr": "le la les des et un une du que qui dans est pour pas sur avec ne au aux ce",
    "de": "der die das und den von zu mit sich des auf ist im dem nicht ein eine auch es wird",
    "es": "el los las y que en un una por con no para su al lo como del se más pero",
}
LANGUAGES = (*FUNCTION_WORDS, "other")
_LANGUAGE_OF = {w: i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}


class Model(NamedTuple):
    vectors: np.ndarray  # (BUCKETS + 1, DIMENSIONS); the last row stands for padding
    filters: list[np.ndarray]  # one (width, DIMENSIONS, FILTERS) for each width
    biases: np.ndarray  # (widths * FILTERS,)
    output: np.ndarray  # (widths * FILTERS + 1,); the last is the constant
    thresholds: np.ndarray  # one for each of LANGUAGES, in logits


class Words(NamedTuple):
    features: np.ndarray  # (distinct words + 1, FEATURES); the last row is padding
    languages: np.ndarray  # (languages, distinct words + 1)
    ids: np.ndarray  # the words of all texts in turn, with padding after each text
    starts: np.ndarray
    lengths: np.ndarray  # words of each text, without padding


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of a word and its beginnings, in lower case and without marks around it."""
    bare = (word.lower().strip("\"'.,;:!?()[]{}<>#*$%&|-_") or word).encode("utf-8", "replace")
    return zlib.crc32(bare) % BUCKETS, *(zlib.crc32(bare[:n], n) % BUCKETS for n in STEMS)


def tokenised(texts: list[str | None]) -> Words:
    seen: dict[str, int] = {}
    ids, lengths = [], []
    for text in texts:
        words = text.split() if text else []
        ids += [seen.setdefault(w, len(seen)) for w in words]
        ids += [-1] * PADDING
        lengths.append(len(words))
    features = np.full((len(seen) + 1, FEATURES), BUCKETS, dtype=np.int32)
    features[:-1] = np.array([word_features(w) for w in seen], dtype=np.int32).reshape(-1, FEATURES)
    languages = np.zeros((len(LANGUAGES) - 1, len(seen) + 1), dtype=np.int32)
    for word, lang in _LANGUAGE_OF.items():
        for form in (word, word.capitalize()):
            if form in seen:
                languages[lang, seen[form]] = 1
    lengths = np.array(lengths, dtype=np.int64)
    starts = np.cumsum(lengths + PADDING) - lengths - PADDING
    return Words(features, languages, np.array(ids, dtype=np.int32), starts, lengths)


def language_of(words: Words) -> np.ndarray:
    """The language with most function words in each text; ``other`` if there are none."""
    hits = np.add.reduceat(np.take(words.languages, words.ids, axis=1), words.starts, axis=1)
    return np.where(hits.max(axis=0) > 0, hits.argmax(axis=0), len(LANGUAGES) - 1)


def strongest(model: Model, words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's largest answer in each text, and its answers at every word.

    Filters come first in both, so that numpy runs along the words."""
    vectors = model.vectors[words.features].sum(axis=1)
    padding = ((words.starts + words.lengths)[:, None] + np.arange(PADDING)).ravel()
    tops, answers = [], []
    for width, weights in zip(WIDTHS, model.filters):
        answer = np.take((vectors @ weights[0]).T.copy(), words.ids, axis=1)
        for k in range(1, width):
            answer[:, :-k] += np.take((vectors @ weights[k]).T.copy(), words.ids[k:], axis=1)
        answer[:, padding] = -np.inf
        tops.append(np.maximum.reduceat(answer, words.starts, axis=1))
        answers.append(answer)
    return np.vstack(tops), answers


def logits(model: Model, words: Words) -> np.ndarray:
    top, _ = strongest(model, words)
    return model.output[:-1] @ np.maximum(top + model.biases[:, None], 0) + model.output[-1]


def starting_model(words: Words, labels: np.ndarray, rng: np.random.Generator) -> Model:
    """Random weights, but for one dimension of the vectors and the filter that reads it.

    That dimension holds how much more often a bucket occurs in toxic texts than in
    others (a smoothed log ratio), which spares the network a long search."""
    counts = np.zeros((2, BUCKETS + 1))
    for start, length, label in zip(words.starts, words.lengths, labels):
        counts[label, np.unique(words.features[words.ids[start:start + length]])] += 1
    share = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1.0)
    evidence = np.log(share[1] / share[0]) * (counts.sum(axis=0) / (counts.sum(axis=0) + 5.0))
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = evidence / FEATURES
    vectors[BUCKETS] = 0
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, 0] = 1.0
    output = np.full(len(WIDTHS) * FILTERS + 1, 0.1, dtype=np.float32)
    output[-1] = np.log(max(labels.mean(), 1e-3) / max(1 - labels.mean(), 1e-3))
    return Model(vectors, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), output, np.zeros(len(LANGUAGES)))


def train_step(model: Model, words: Words, labels: np.ndarray, weights: np.ndarray, sums: Model, rate: float) -> None:
    """One step of gradient descent on the log loss, with steps scaled by past gradients.

    Only the words that gave a filter's strongest answer are changed."""

    def descend(values: np.ndarray, past: np.ndarray, gradient: np.ndarray, at=...) -> None:
        past[at] += gradient ** 2
        values[at] -= rate * gradient / np.sqrt(past[at] + 1e-6)

    top, answers = strongest(model, words)
    hidden = np.maximum(top + model.biases[:, None], 0)
    error = (1 / (1 + np.exp(-(model.output[:-1] @ hidden + model.output[-1]))) - labels) * weights / len(labels)
    back = (model.output[:-1, None] * error * (hidden > 0)).astype(np.float32)
    steps = np.append(hidden @ error, error.sum()).astype(np.float32)
    touched, changes = [], []
    text_of = np.repeat(np.arange(len(words.starts)), words.lengths + PADDING)
    for i, (width, own) in enumerate(zip(WIDTHS, model.filters)):
        rows = slice(i * FILTERS, (i + 1) * FILTERS)
        which, at = np.nonzero(answers[i] == np.take(top[rows], text_of, axis=1))
        # Of equal answers, the first counts.
        _, first = np.unique(which * len(words.starts) + text_of[at], return_index=True)
        at, which = at[first], which[first]
        slope = back[rows][which, text_of[at]]
        at, which, slope = at[slope != 0], which[slope != 0], slope[slope != 0]
        gradient = np.zeros_like(own)
        for k in range(width):
            buckets = words.features[words.ids[at + k]]
            vector = model.vectors[buckets].sum(axis=1)
            np.add.at(gradient[k].T, which, slope[:, None] * vector)
            touched.append(buckets.ravel())
            changes.append(np.repeat(slope[:, None] * own[k].T[which], FEATURES, axis=0))
        descend(own, sums.filters[i], gradient)
    rows, place = np.unique(np.concatenate(touched), return_inverse=True)
    gradient = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
    np.add.at(gradient, place, np.concatenate(changes))
    descend(model.vectors, sums.vectors, gradient, rows)
    model.vectors[BUCKETS] = 0
    descend(model.biases, sums.biases, back.sum(axis=1))
    descend(model.output, sums.output, steps)


def language_thresholds(scores: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """The cut with most right decisions, weighing both classes by the root of their size.

    A language's own cut is drawn towards that of all languages, the more the fewer toxic or
    other texts it has: half way at ``STEADY`` of them."""

    def best(s: np.ndarray, y: np.ndarray) -> float:
        order = np.argsort(s, kind="stable")
        s, y = s[order], y[order]
        cost = np.where(y == 1, 1 / np.sqrt(max(y.sum(), 1)), -1 / np.sqrt(max((1 - y).sum(), 1)))
        lost = np.concatenate([[0], np.cumsum(cost)])
        edges = np.concatenate([[s[0] - 1], (s[1:] + s[:-1]) / 2, [s[-1] + 1]])
        # Of equally good cuts, the middle of them.
        good = np.flatnonzero(np.isclose(lost, lost.min()))
        return float(edges[good].mean())

    if not 0 < labels.sum() < len(labels):
        return np.zeros(len(LANGUAGES))
    common = best(scores, labels)
    own = []
    for i in range(len(LANGUAGES)):
        y = labels[languages == i]
        known = int(min(y.sum(), len(y) - y.sum()))
        own.append((known * best(scores[languages == i], y) + STEADY * common) / (known + STEADY) if known else common)
    return np.array(own)


def train(texts: list[str | None], labels: list[int], epochs: int = 4, batch: int = 128, rate: float = 0.05,
          seed: int = 0) -> Model:
    """Fits the network; every fifth text is kept for the thresholds.

    Without texts of both labels there is nothing to learn, and all texts get a score
    just below or above one half, by the label there is (0 if there is none)."""
    y = np.array(labels, dtype=np.int64)
    rng = np.random.default_rng(seed)
    if len(set(labels)) < 2:
        sign = 1.0 if labels and labels[0] == 1 else -1.0
        zeros = [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS]
        output = np.zeros(len(WIDTHS) * FILTERS + 1, np.float32)
        output[-1] = 0.1 * sign
        return Model(np.zeros((BUCKETS + 1, DIMENSIONS), np.float32), zeros, np.zeros(len(output) - 1, np.float32), output,
                     np.zeros(len(LANGUAGES)))
    kept = np.arange(len(y)) % 5 == 4
    if len(set(y[~kept])) < 2:
        kept[:] = False
    fit = np.flatnonzero(~kept)
    model = starting_model(tokenised([texts[i] for i in fit]), y[fit], rng)
    sums = Model(*(np.zeros_like(x) if isinstance(x, np.ndarray) else [np.zeros_like(w) for w in x] for x in model))
    # Toxic texts are rare: both classes weigh alike in the loss.
    weight = np.where(y == 1, 0.5 / y[fit].mean(), 0.5 / (1 - y[fit].mean()))
    rng.shuffle(fit)
    parts = [fit[i:i + batch] for i in range(0, len(fit), batch)]
    parts = [(tokenised([texts[j] for j in part]), y[part], weight[part]) for part in parts]
    for _ in range(epochs):
        for i in rng.permutation(len(parts)):
            train_step(model, *parts[i], sums, rate)
    check = np.flatnonzero(kept) if kept.any() else fit
    found = [(logits(model, w), language_of(w)) for w in (tokenised([texts[j] for j in check[i:i + batch]])
                                                        for i in range(0, len(check), batch))]
    cuts = language_thresholds(np.concatenate([s for s, _ in found]), y[check], np.concatenate([g for _, g in found]))
    return model._replace(thresholds=cuts)


def probabilities(model: Model, texts: list[str | None]) -> np.ndarray:
    """The score of each text, at 0.5 where its language's threshold lies."""
    words = tokenised(texts)
    z = logits(model, words) if model.filters[0].any() else np.full(len(texts), model.output[-1])
    z = np.where(words.lengths > 0, z, model.output[-1] - 1.0) - model.thresholds[language_of(words)]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    max_rows: int) -> tuple[list[str | None], list[int]]:
    """At most ``max_rows`` labelled texts, chosen by a hash of the id, in a fixed order."""
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
             .select("id", "text", "label").toArrow())
    rows = sorted(zip(*(found.column(c).to_pylist() for c in ("id", "label", "text"))), key=lambda r: (zlib.crc32(str(r[0]).encode()), str(r)))
    return [r[2] for r in rows], [r[1] for r in rows]


def scored(docs: DataFrame, model: Model, id_col: str, text_col: str) -> DataFrame:
    """``(id, score)`` per row, over its whole text: nothing but the text is looked at.

    Empty and null texts score below the threshold. The model is a few megabytes,
    whatever the size of the table."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])
    # A plain tuple: executors need no installed copy of this library to read it.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches):
        for part in blocks(batches, "text"):
            score = probabilities(Model(*shared.value), part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score, pa.float64())], ["id", "score"])

    return rows.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: Model, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        # A column of nulls only arrives without text type.
        values = [t if isinstance(t, str) else None for t in texts]
        parts = [probabilities(Model(*shared.value), values[i:i + 500]) for i in range(0, len(values), 500)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.where(score(F.col(text_col)) < 0.5)
