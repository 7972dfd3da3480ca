"""Toxicity scores from character n-grams.

A word is the mean of the embeddings of its character n-grams, so a misspelling that was never seen
still lies near the word it hides.  A passage is the mean of its words; a linear softmax on top gives
its score, and the worst passage decides for the document, so one insult counts in a text of any
length.  Embeddings and softmax are trained together, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of the training sample: documents of each label, and the characters one may have.
MAX_EXAMPLES = 1_500
MAX_EXAMPLE_CHARS = 8_000
PASSAGE_WORDS = 4
BUCKETS = 1 << 18
DIMENSIONS = 8
EPOCHS = 100
_SIZES = (3, 4, 5, 6)
_SEGMENT = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word number) of every n-gram of a text whose words stand between single spaces.

    The spaces belong to the n-grams, so beginnings and ends of words differ from their middles.
    """
    data = np.frombuffer(text, np.uint8)
    space = data == 32
    word = np.cumsum(space) - 1
    spaces = np.concatenate([[0], np.cumsum(space)])
    value = np.zeros(len(data), np.uint64)
    buckets, words = [], []
    for n in range(1, _SIZES[-1] + 1):
        count = len(data) - n + 1
        if count <= 0:
            break
        value = (value[:count] ^ data[n - 1 :]) * _ODD
        value ^= value >> np.uint64(32)
        if n in _SIZES:
            starts = np.flatnonzero(spaces[n - 1 : n - 1 + count] == spaces[1 : 1 + count])
            buckets.append((value[starts] % np.uint64(BUCKETS)).astype(np.int32))
            words.append(word[starts])
    return (np.concatenate(buckets), np.concatenate(words)) if buckets else (np.zeros(0, np.int32), np.zeros(0, np.int64))


def _segments(text: str | None) -> Iterator[bytes]:
    """The words of a whole text between single spaces, in pieces that overlap by a passage."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    start = 0
    step = _SEGMENT // 8
    while start < len(words):
        yield b" " + b" ".join(words[start : start + step + PASSAGE_WORDS - 1]) + b" "
        start += step


@dataclass
class Model:
    weights: np.ndarray  # for each bucket, its embedding times the softmax's difference of labels
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without words has that of its bias alone."""
        best = max((_passages(self.weights, *word_ngrams(s)).max(initial=-np.inf) for s in _segments(text)), default=-np.inf)
        return float(1 / (1 + np.exp(-np.clip((best if np.isfinite(best) else 0.0) + self.bias, -30, 30))))


def _word_means(weights: np.ndarray, buckets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(words)
    return np.bincount(words, weights[buckets]) / np.maximum(counts, 1), counts


def _passages(weights: np.ndarray, buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Mean over each run of PASSAGE_WORDS words; a shorter text is one passage."""
    if not len(words):
        return np.zeros(0)
    means, _ = _word_means(weights, buckets, words)
    width = min(PASSAGE_WORDS, len(means))
    sums = np.concatenate([[0], np.cumsum(means)])
    return (sums[width:] - sums[:-width]) / width


def train(texts: list[str], labels: list[int], seed: int = 0) -> Model:
    """Fit embeddings and softmax together by full-batch Adagrad.

    At first a document is the mean of its passages; later its worst passage alone, as in scoring.
    """
    rng = np.random.default_rng(seed)
    tokens = [t.lower().encode("utf-8", "surrogatepass").split() for t in texts]
    lengths = np.array([len(t) for t in tokens])
    used = lengths > 0
    y = np.asarray(labels, float)[used]
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(BUCKETS), float(np.log((np.sum(labels) + 1) / (len(labels) - np.sum(labels) + 1))))
    lengths = lengths[used]
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    # n-grams are kept once for each different word.
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in tokens for w in t))}
    word = np.fromiter((vocabulary[w] for t in tokens for w in t), np.int64, firsts[-1])
    buckets, words = word_ngrams(b" ".join([b"", *vocabulary, b""]))
    doc = np.repeat(np.arange(len(y)), lengths)

    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = rng.normal(0, 1, DIMENSIONS), 0.0
    past = [np.full_like(embeddings, 1e-8), np.full_like(softmax, 1e-8), 1e-8]
    width = np.minimum(PASSAGE_WORDS, lengths)
    for epoch in range(EPOCHS):
        by_word, counts = _word_means(embeddings @ softmax, buckets, words)
        means = by_word[word]
        if epoch < EPOCHS // 4:
            share = 1 / lengths[doc]
        else:
            sums = np.concatenate([[0], np.cumsum(means)])
            starts = np.arange(len(means))
            ends = np.minimum(starts + width[doc], firsts[doc + 1])
            passage = np.where(ends - starts == width[doc], (sums[ends] - sums[starts]) / width[doc], -np.inf)
            top = np.flatnonzero(passage == np.maximum.reduceat(passage, firsts[:-1])[doc])
            worst = top[np.unique(doc[top], return_index=True)[1]]
            share = np.zeros(len(means))
            for k in range(PASSAGE_WORDS):
                inside = k < width
                share[worst[inside] + k] = 1 / width[inside]
        scale = 10.0 if epoch < EPOCHS // 4 else 1.0
        logits = scale * np.bincount(doc, means * share) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
        by_word = np.bincount(word, scale * error[doc] * share, len(counts)) / np.maximum(counts, 1)
        by_bucket = np.bincount(buckets, by_word[words], BUCKETS)
        steps = [by_bucket[:, None] * softmax, by_bucket @ embeddings, error.sum()]
        for k, step in enumerate(steps):
            past[k] = past[k] + step**2
        embeddings -= 0.5 * steps[0] / np.sqrt(past[0])
        softmax -= 0.1 * steps[1] / np.sqrt(past[1])
        bias -= 0.1 * steps[2] / np.sqrt(past[2])
    return Model((embeddings @ softmax).astype(np.float32), float(bias))


def training_sample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[list[str], list[int]]:
    """At most MAX_EXAMPLES labelled texts of either label, chosen by a keyed hash."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    text = F.col("text").cast("string")
    fit = docs.where(F.length(text).between(1, MAX_EXAMPLE_CHARS))
    # Only ids are joined and sorted; the few texts are fetched by them afterwards.
    ids = fit.select("doc_id").distinct().join(known, "doc_id")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    chosen = {r.doc_id: r.toxic for label in (0, 1) for r in ids.where(F.col("toxic") == label).orderBy(draw, "doc_id").limit(MAX_EXAMPLES).collect()}
    wanted = docs.sparkSession.createDataFrame([(i,) for i in chosen], fit.select("doc_id").schema)
    rows = fit.join(F.broadcast(wanted), "doc_id").groupBy("doc_id").agg(F.min(text).alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text for r in rows], [chosen[r.doc_id] for r in rows]


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, any others), from the whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, schema)
