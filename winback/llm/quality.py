"""Quality scores learnt from good documents and unlabelled ones.

Nobody labels bad web text completely, so the model never sees a negative example.  It minimises the
non-negative unbiased risk: the share of good documents among the unlabelled ones (the class prior)
is estimated first, and the good documents' part is then taken out of the unlabelled documents' loss.

A text counts by what its characters look like in runs of three (letters, digits and marks by kind),
by its words, and by how much it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.shingles import shingle_hashes, word_hashes

# Bounds of the training sample: good documents, unlabelled ones, and the characters one may have.
MAX_TRUSTED = 2_000
MAX_UNLABELLED = 4_000
MAX_EXAMPLE_CHARS = 20_000
WORD_BUCKETS = 1 << 14
EPOCHS = 200
_SEGMENT = 1 << 20


# Kinds of characters; all others, beyond ASCII and controls too, are of one kind.
CHARACTER_KINDS = [
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\n",
    ".",
    ",",
    ";:",
    "!",
    "?",
    "-",
    "'\"",
    "()[]{}<>",
    "|",
    "#$%&*+/=@\\^_`~",
]
N_KINDS = len(CHARACTER_KINDS) + 1
KINDS = np.zeros(256, np.int32)
for _kind, _characters in enumerate(CHARACTER_KINDS, 1):
    KINDS[list(_characters.encode())] = _kind
N_FEATURES = N_KINDS**3 + WORD_BUCKETS + 3


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, values) of the features of a whole text, in bounded memory; none for a text without words."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    shapes = np.zeros(N_KINDS**3, np.int64)
    for start in range(0, len(text), _SEGMENT):
        data = np.frombuffer(text[start : start + _SEGMENT + 2].encode("utf-8", "surrogatepass"), np.uint8)
        kind = KINDS[data]
        if len(kind) > 2:
            shapes += np.bincount((kind[:-2] * N_KINDS + kind[1:-1]) * N_KINDS + kind[2:], minlength=len(shapes))
    seen = np.flatnonzero(shapes)
    buckets, counts = np.unique((words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    shingles = np.sort(shingle_hashes(words, 3))
    repeats = [np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0, np.mean(shingles[1:] == shingles[:-1]) if len(shingles) > 1 else 0.0]
    values = [
        np.sqrt(shapes[seen] / max(shapes.sum(), 1)),
        np.sqrt(counts / len(words)) / 16,
        np.array([*repeats, 1 / np.sqrt(len(words))]),
    ]
    numbers = [seen, N_KINDS**3 + buckets, np.arange(N_FEATURES - 3, N_FEATURES)]
    return np.concatenate(numbers), np.concatenate(values).astype(np.float32)


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: str | None) -> float:
        """Probability that a text is good; a text without words has that of the bias alone."""
        numbers, values = features(text)
        return float(_sigmoid(self.weights[numbers] @ values + self.bias))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Rows:
    """Sparse rows of features."""

    def __init__(self, texts: list[str]):
        parts = [features(t) for t in texts]
        self.count = len(parts)
        self.row = np.repeat(np.arange(len(parts)), [len(n) for n, _ in parts])
        self.number = np.concatenate([n for n, _ in parts]) if parts else np.zeros(0, np.int64)
        self.value = np.concatenate([v for _, v in parts]) if parts else np.zeros(0, np.float32)

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, weights[self.number] * self.value, self.count) + bias

    def gradient(self, by_row: np.ndarray) -> tuple[np.ndarray, float]:
        return np.bincount(self.number, by_row[self.row] * self.value, N_FEATURES), float(by_row.sum())


def _descend(gradient, epochs: int, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Adam over all rows at once."""
    state = np.zeros(N_FEATURES + 1)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for epoch in range(1, epochs + 1):
        by_weight, by_bias = gradient(state[:-1], state[-1])
        step = np.append(by_weight + decay * state[:-1], by_bias)
        mean = 0.9 * mean + 0.1 * step
        square = 0.99 * square + 0.01 * step**2
        state -= 0.05 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    return state[:-1], float(state[-1])


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled, from scores that tell the two samples apart.

    Above any score lie at least prior * (share of the good there) of the unlabelled, so the least
    ratio of the two shares bounds the prior; shares of few documents are held back by their error.
    """
    cuts = np.unique(trusted)
    good = 1 - np.searchsorted(np.sort(trusted), cuts) / len(trusted)
    all_ = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    error = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(trusted)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((all_ + error) / good)
    return float(np.clip(all_[best] / good[best], 0.01, 0.99))


def train(trusted: list[str], unlabelled: list[str]) -> Model:
    """Fit a linear model on trusted good texts and unlabelled ones.

    Without texts of either sort every score is 0.5.
    """
    if not trusted or not unlabelled:
        return Model(np.zeros(N_FEATURES), 0.0, 0.5)
    # The prior is read from halves that the separating model has not seen.
    good, rest = _Rows(trusted[::2]), _Rows(unlabelled[::2])

    def separate(w, b):
        g = good.gradient((_sigmoid(good.logits(w, b)) - 1) / good.count)
        u = rest.gradient(_sigmoid(rest.logits(w, b)) / rest.count)
        return g[0] + u[0], g[1] + u[1]

    separator = _descend(separate, EPOCHS // 3)
    prior = class_prior(_Rows(trusted[1::2] or trusted).logits(*separator), _Rows(unlabelled[1::2] or unlabelled).logits(*separator))

    good, rest = _Rows(trusted), _Rows(unlabelled)

    def risk(w, b):
        p, u = good.logits(w, b), rest.logits(w, b)
        as_good = good.gradient(prior * (_sigmoid(p) - 1) / good.count)
        # Loss of the bad documents: that of the unlabelled without the good ones' part.
        bad_loss = np.mean(np.logaddexp(0, u)) - prior * np.mean(np.logaddexp(0, p))
        by_u, by_p = rest.gradient(_sigmoid(u) / rest.count), good.gradient(prior * _sigmoid(p) / good.count)
        bad = by_u[0] - by_p[0], by_u[1] - by_p[1]
        if bad_loss < 0:
            # A negative loss means that the model fits noise: only that is mended in this step.
            return -bad[0], -bad[1]
        return as_good[0] + bad[0], as_good[1] + bad[1]

    return Model(*_descend(risk, EPOCHS), prior)


def training_sample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[list[str], list[str]]:
    """At most MAX_TRUSTED texts labelled good and MAX_UNLABELLED texts of any kind, chosen by a keyed hash."""
    text = F.col("text").cast("string")
    fit = docs.where(F.length(text).between(1, MAX_EXAMPLE_CHARS) & F.col("doc_id").isNotNull())
    ids = fit.select("doc_id").distinct()
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")

    def chosen(rows: DataFrame, salt: int, count: int) -> list:
        return [r.doc_id for r in rows.orderBy(F.xxhash64(F.lit(seed + salt), "doc_id"), "doc_id").limit(count).collect()]

    samples = [chosen(ids.join(trusted, "doc_id"), 0, MAX_TRUSTED), chosen(ids, 1, MAX_UNLABELLED)]
    wanted = docs.sparkSession.createDataFrame([(i,) for i in sorted({*samples[0], *samples[1]})], ids.schema)
    texts = dict(fit.join(F.broadcast(wanted), "doc_id").groupBy("doc_id").agg(F.min(text)).collect())
    return [texts[i] for i in samples[0]], [texts[i] for i in samples[1]]


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, any others), from the whole text.

    Null and empty texts get the bias's score; repeated rows are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, schema)
