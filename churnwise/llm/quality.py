"""Text quality by positive-unlabelled learning.

Trusted good texts are known, bad ones are not: the rest of the web text is a mixture. The
non-negative unbiased risk estimates the loss of a classifier from these two samples and the
share of good texts in the mixture (the class prior). For a loss ``l`` it is

    prior * mean_P l(+g) + max(0, mean_U l(-g) - prior * mean_P l(-g)),

where P are the trusted texts and U the mixture. The prior is estimated by a first classifier of P
against U: in the range of scores that is purest in P, U holds good texts only, so the ratio of
the shares of U and P there is the prior.

A text is described by the frequencies of pairs of neighbouring character classes (letters by
case, digits, spaces and each mark on its own) and by how often words repeat. Neither the
language, the source nor an id takes part.

Defined results: null and empty texts are described by zeros and get a score like any other text.
Every input row gives one result row, also when ids are null or repeated. With fewer than two trusted
or two other texts to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read
from churnwise.llm.texts import Words, flat, slices

# Texts that the classifier learns from, at most, of each of the two kinds.
SAMPLE_TEXTS = 8_000

_MARKS = b"\n \t.,;:!?'\"-_()[]{}<>/\\|@#$%&*+=~^`"
_CLASSES = len(_MARKS) + 5
_CLASS_OF = np.full(256, _CLASSES - 1, np.int32)
_CLASS_OF[128:] = _CLASSES - 2
_CLASS_OF[[*range(48, 58)]] = _CLASSES - 3
_CLASS_OF[[*range(65, 91)]] = _CLASSES - 4
_CLASS_OF[[*range(97, 123)]] = _CLASSES - 5
_CLASS_OF[[*_MARKS]] = np.arange(len(_MARKS))
WIDTH = _CLASSES * _CLASSES + 3


def describe(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Features of flat texts: roots of class-pair frequencies, repeated neighbours, repeated words, length."""
    texts = len(ends) - 1
    out = np.zeros((texts, WIDTH), np.float32)
    classes = _CLASS_OF[data]
    pairs = classes[:-1] * _CLASSES + classes[1:]
    words = Words(data, ends)
    for k in range(texts):
        low, high = ends[k], ends[k + 1]
        if high - low > 1:
            out[k, :-3] = np.bincount(pairs[low:high - 1], minlength=WIDTH - 3) / (high - low)
        own = words.hashes[words.bounds[k]:words.bounds[k + 1]]
        if len(own) > 1:
            out[k, -3] = np.mean(own[1:] == own[:-1])
            # Of the average window of 50 words, as texts of any length repeat some words.
            whole = len(own) // 50 * 50
            windows = np.sort(own[:whole].reshape(-1, 50), axis=1)
            repeated = np.mean(windows[:, 1:] == windows[:, :-1], axis=1) * 49 / 50
            if whole < len(own):
                repeated = np.append(repeated, 1 - len(np.unique(own[whole:])) / (len(own) - whole))
            out[k, -2] = repeated.mean()
        out[k, -1] = np.log1p(high - low) / 100
    return np.sqrt(out)


@dataclass
class QualityModel:
    """A linear classifier of standardised features, with the class prior it was fitted under."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale).astype(np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = self.standardised(features) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))


def _minimise(model: QualityModel, every_p: np.ndarray, every_u: np.ndarray, prior: float | None, steps: int = 1_500) -> None:
    """Give the model weights that minimise the non-negative risk, or the plain loss of P against U without a prior.

    Each step follows the slope over a few hundred texts of each kind.
    """
    draws = np.random.default_rng(7)
    weights, bias = np.zeros(every_p.shape[1], np.float32), 0.0
    moment, spread = np.zeros(len(weights) + 1, np.float32), np.zeros(len(weights) + 1, np.float32)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        positive = model.standardised(every_p[draws.integers(0, len(every_p), 400)])
        mixed = model.standardised(every_u[draws.integers(0, len(every_u), 400)])
        p, u = sigmoid(positive @ weights + bias), sigmoid(mixed @ weights + bias)
        # Derivatives of the logistic loss by the margin: p - 1 where the label is +1, p where it is -1.
        if prior is None:
            at_p, at_u = (p - 1) / 2, u / 2
        else:
            negative_risk = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
            # A negative estimate shows overfitting: step back from it instead of following it.
            at_p, at_u = (prior * (p - 1) - prior * p, u) if negative_risk >= 0 else (prior * p, -u)
        slope = np.append(positive.T @ at_p / len(p) + mixed.T @ at_u / len(u) + 1e-4 * weights,
                          at_p.mean() + at_u.mean())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        change = 0.02 * (1 - step / (steps + 1)) * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    model.weights, model.bias = weights, float(bias)


def estimate_prior(positive_scores: np.ndarray, mixed_scores: np.ndarray) -> float:
    """The share of good texts in a mixture: the least ratio of shares above a score, with a margin for chance."""
    cuts = np.quantile(positive_scores, np.linspace(0.05, 0.9, 50))
    of_p = np.array([np.mean(positive_scores >= cut) for cut in cuts])
    of_u = np.array([np.mean(mixed_scores >= cut) for cut in cuts])
    chance = np.sqrt(1 / len(positive_scores)) + np.sqrt(1 / len(mixed_scores))
    best = np.argmin((of_u + chance) / of_p)
    return float(np.clip(of_u[best] / of_p[best], 0.01, 0.99))


def fit(positive: np.ndarray, mixed: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit features of trusted texts and of a mixture; ``prior`` is estimated if it is not given."""
    # The samples stay in half precision; only what a step looks at is unpacked.
    total = len(positive) + len(mixed)
    centre = (positive.sum(0, dtype=np.float32) + mixed.sum(0, dtype=np.float32)) / total
    spread = sum(((part[k:k + 500].astype(np.float32) - centre) ** 2).sum(0)
                 for part in (positive, mixed) for k in range(0, len(part), 500))
    model = QualityModel(centre, np.sqrt(spread / total) + np.float32(1e-3), np.zeros(len(centre), np.float32), 0.0, prior or 0.5)
    if prior is None:
        _minimise(model, positive[::2], mixed[::2], None, 600)
        model.prior = estimate_prior(*(np.concatenate([model.scores(part[k:k + 500]) for k in range(0, len(part), 500)])
                                       for part in (positive[1::2], mixed[1::2])))
    _minimise(model, positive, mixed, model.prior)
    return model


def _described(docs: DataFrame, text_col: str) -> DataFrame:
    """The features of each text, as one binary column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            features = describe(*flat(part.column(0)))
            yield pa.record_batch([pa.array([x.astype(np.float16).tobytes() for x in features], pa.binary())], ["features"])

    return docs.select(text_col).mapInArrow(rows, "features binary")


def _sampled(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, sample_texts: int) -> np.ndarray:
    """Features of at most ``sample_texts`` of the documents in ``ids`` (one column, _id), drawn by a hash of their id.

    Only ids are ranked, and only those that a first draw lets through. The texts are then read where they are.
    """
    draw, total = F.xxhash64("_id"), ids.count()
    # Twice as many as needed, so that too few are practically never left.
    share = min(1.0, (2 * sample_texts + 100) / max(total, 1))
    drawn = (ids.where(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30))).orderBy(draw, "_id").limit(sample_texts).distinct())
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # Rows that repeat an id could be many.
    chosen = _described(named.join(F.broadcast(drawn), "_id", "left_semi"), "_text").limit(sample_texts)
    return np.frombuffer(b"".join(sorted(row[0] for row in chosen.toLocalIterator())), np.float16).reshape(-1, WIDTH)


def train(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          prior: float | None = None, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from documents, a mixture, of which those whose id is in ``trusted`` (one column) are known to be good."""
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"))
    good = ids.join(trusted.toDF("_id"), "_id", "left_semi")
    p, u = (_sampled(docs, own, id_col, text_col, sample_texts) for own in (good, ids))
    if len(p) < 2 or len(u) < 2:
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 0.0, 0.5)
    return fit(p, u, prior)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """The same documents with the score of their whole text, from 0 to 1, in a new column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            parts = slices(iter([pa.record_batch([batch], ["text"])]), 0)
            found = [own.scores(describe(*flat(part.column(0)))) for part in parts]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.col(text_col)))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents labelled as good, and from all documents as the mixture."""
    return train(docs, labels.where(F.col("quality") == 1).select("doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document's text? A third of the documents is held out of the training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_on_labels(docs.where(~held_out), read(spark, data_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
