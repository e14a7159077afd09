"""Supervised subword embeddings: a document is the average of its words' learned vectors, read by a softmax.

A word's vector is the average of the vectors of its hashed pieces: the
character n-grams of the word with its borders and, if asked for, the word
itself and a mark for a word that repeats the one before it. Misspelt or
unseen words share most pieces with words seen in training. Vectors and
softmax weights are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import buffer_of, map_slices, one_array, texts, word_codes

_PRIME = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class SubwordSettings:
    """``sample_rows`` bounds the labelled documents used for training, half of them from each class."""

    buckets: int = 1 << 18
    dimensions: int = 4
    sizes: tuple[int, ...] = (3, 4, 5)
    whole_words: bool = False
    repeats: bool = False
    epochs: int = 14
    rate: float = 0.5
    sample_rows: int = 4000
    seed: int = 7


@dataclass
class SubwordModel:
    """What scoring needs: for each piece its vector's share of the log-odds, and the intercept."""

    settings: SubwordSettings
    odds: np.ndarray
    repeat_odds: float
    intercept: float


def word_pieces(words: pa.Array, settings: SubwordSettings) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the pieces of each word, word after word, and the number of pieces per word."""
    raw, at = buffer_of(words)
    n = len(words)
    size = np.diff(at)
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    ends = np.cumsum(size + 2)
    starts = ends - size - 2
    data = np.empty(int(ends[-1]) if n else 0, dtype=np.uint8)
    data[starts], data[ends - 1] = 60, 62
    data[np.arange(len(low)) + np.repeat(2 * np.arange(n) + 1, size)] = low
    word_of = np.repeat(np.arange(n), size + 2)
    room = ends[word_of] - np.arange(len(data))
    found, owner = [], []
    rolling = np.zeros(len(data), dtype=np.uint64)
    for k in range(max(settings.sizes)):
        own = rolling[: len(data) - k]
        own *= _PRIME
        own += data[k:].astype(np.uint64) + np.uint64(1)
        if k + 1 in settings.sizes:
            start = np.flatnonzero(room > k)
            found.append(_bucket(rolling[start] + np.uint64(k), settings))
            owner.append(word_of[start])
    if settings.whole_words:
        powers = np.cumprod(np.full(int(size.max(initial=0)) + 2, _PRIME, dtype=np.uint64))
        place = np.arange(len(data)) - starts[word_of]
        total = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place])])
        found.append(_bucket(total[ends] - total[starts], settings))
        owner.append(np.arange(n))
    pieces, owners = np.concatenate(found), np.concatenate(owner)
    # Words without any piece (shorter than the smallest size) keep an empty list.
    order = np.argsort(owners, kind="stable")
    return pieces[order], np.bincount(owners, minlength=n)


def _bucket(keys: np.ndarray, settings: SubwordSettings) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((keys ^ (keys >> np.uint64(32))) % np.uint64(settings.buckets)).astype(np.int32)


def _repeated(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each text's words that repeat the word before them."""
    again = np.zeros(len(codes) + 1)
    again[1:-1] = codes[1:] == codes[:-1]
    again[offsets[:-1]] = 0
    total = np.concatenate([[0], np.cumsum(again)])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def document_bags(text: pa.Array, settings: SubwordSettings) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct pieces and their weights in the average; the last bucket marks repeats."""
    codes, offsets, words = word_codes(text)
    pieces, count = word_pieces(words, settings)
    first = np.concatenate([[0], np.cumsum(count)])
    repeated = _repeated(codes, offsets)
    bags = []
    for i in range(len(text)):
        own, times = np.unique(codes[offsets[i]: offsets[i + 1]], return_counts=True)
        n = count[own]
        at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(own) else []
        buckets, back = np.unique(pieces[np.asarray(at, dtype=np.int64)], return_inverse=True)
        weight = np.bincount(back, np.repeat(times / np.maximum(n, 1), n), len(buckets)) / max(times.sum(), 1)
        if settings.repeats:
            buckets, weight = np.append(buckets, settings.buckets), np.append(weight, repeated[i])
        bags.append((buckets.astype(np.int32), weight.astype(np.float32)))
    return bags


def train(text: pa.Array, labels: np.ndarray, share: float, settings: SubwordSettings) -> SubwordModel:
    """Trains vectors and softmax together; ``share`` is the label's share in all labelled rows.

    Each row's step is divided by the root of its summed squared gradients, so
    that rare pieces, which carry most of the signal, learn as fast as common ones.
    """
    rng = np.random.default_rng(settings.seed)
    bags = document_bags(text, settings)
    vectors = rng.normal(0, 0.1, (settings.buckets + 1, settings.dimensions)).astype(np.float32)
    vector_steps = np.full(settings.buckets + 1, 1e-8, dtype=np.float32)
    weights = rng.normal(0, 0.5, (settings.dimensions, 2)).astype(np.float32)
    weight_steps = np.full_like(weights, 1e-8)
    bias, bias_steps = np.zeros(2, dtype=np.float32), np.full(2, 1e-8, dtype=np.float32)
    for epoch in range(settings.epochs):
        rate = settings.rate * (1 - epoch / settings.epochs)
        for i in rng.permutation(len(bags)):
            own, share_of = bags[i]
            hidden = share_of @ vectors[own]
            odds = hidden @ weights + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = weights @ wrong
            vector_steps[own] += share_of**2 * (back @ back)
            weight_steps += np.outer(hidden, wrong) ** 2
            bias_steps += wrong**2
            vectors[own] -= rate * (share_of / np.sqrt(vector_steps[own]))[:, None] * back
            weights -= rate * np.outer(hidden, wrong) / np.sqrt(weight_steps)
            bias -= rate * wrong / np.sqrt(bias_steps)
    direction = weights[:, 1] - weights[:, 0]
    odds = vectors @ direction
    odds[vector_steps <= 1e-8] = 0  # pieces never seen say nothing
    sampled = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return SubwordModel(settings, odds[:-1].astype(np.float32), float(odds[-1]) if settings.repeats else 0.0,
                        float(bias[1] - bias[0] + prior))


def constant_model(share: float, settings: SubwordSettings) -> SubwordModel:
    """Gives every text the same score."""
    return SubwordModel(settings, np.zeros(settings.buckets, dtype=np.float32), 0.0, float(np.log(share / (1 - share))))


def fit_classifier(docs: DataFrame, labels: DataFrame, label_col: str, settings: SubwordSettings) -> SubwordModel:
    """Fits on at most ``settings.sample_rows`` labelled documents, chosen by a hash of their ids.

    Rows with a missing id or label are left out. Where nothing can be learned, as
    labels of both classes are missing or have no documents, every text gets the
    share of label 1, smoothed by one label of each class: 0.5 without any labels.
    """
    named = labels.where(labels[label_col].isin(0, 1) & labels["doc_id"].isNotNull()).select(
        "doc_id", labels[label_col].cast("int").alias("label"))
    counts = {0: 0, 1: 0} | {r["label"]: r["n"] for r in named.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = (counts[1] + 1) / (counts[0] + counts[1] + 2)
    if not all(counts.values()):
        return constant_model(share, settings)
    key, half = F.xxhash64("doc_id"), settings.sample_rows // 2
    chosen = [named.where(F.col("label") == label).orderBy(key, "doc_id").limit(half) for label in (0, 1)]
    # At most sample_rows ids are broadcast.
    sample = texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label")
    rows = sample.toArrow().sort_by("doc_id")
    if len(rows["label"].unique()) < 2:
        return constant_model(share, settings)
    return train(one_array(rows["text"]), rows["label"].to_numpy(), counts[1] / (counts[0] + counts[1]), settings)


def probabilities(text: pa.Array, model: SubwordModel) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the intercept's."""
    codes, offsets, words = word_codes(text)
    pieces, count = word_pieces(words, model.settings)
    total = np.concatenate([[0.0], np.cumsum(model.odds[pieces], dtype=np.float64)])
    first = np.concatenate([[0], np.cumsum(count)])
    of_word = (total[first[1:]] - total[first[:-1]]) / np.maximum(count, 1)
    running = np.concatenate([[0.0], np.cumsum(of_word[codes])])
    mean = (running[offsets[1:]] - running[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    odds = mean + model.intercept
    if model.settings.repeats:
        odds = odds + model.repeat_odds * _repeated(codes, offsets)
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_texts(docs: DataFrame, model: SubwordModel, threshold: float = 0.7) -> DataFrame:
    """``score`` and ``predicted`` for every whole text. The model, a fixed number of floats, is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        found = probabilities(batch["text"], shared.value)
        return {"score": found, "predicted": (found >= threshold).astype(np.int32)}

    rows = texts(docs)
    return map_slices(rows, score, "score double, predicted int")
