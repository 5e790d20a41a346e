"""Scores documents for quality with a factorisation machine.

Features are the text's words, hashed into buckets, and figures on its structure
and size. Besides a weight, each feature has a short vector, and each pair of
features interacts by the product of theirs. The sum over all pairs comes from the
square of a sum less a sum of squares, so scoring takes time in proportion to
the number of features.

Only the text is looked at. Null and empty texts get the score of a text of no
words; repeated rows get equal scores. Without labels, or with one kind only,
every text gets the same score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.labelled import in_fold, sample_labelled, sigmoid
from rhythmlake.llm.spans import LOWER, WHITE, Texts, annotate, find_words, lists, word_hashes
from rhythmlake.sources.tables import read_table

#: The model learns from so many good and so many poor documents at most.
SAMPLE_ROWS = 4000
BUCKETS, FACTORS = 1 << 14, 8
THRESHOLD = 0.7
EPOCHS, BATCH_ROWS, STEP = 12, 64, 0.1

_BYTES = np.arange(256)
_ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
#: Kinds of bytes whose shares in a text are features.
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    ~_ALPHANUMERIC & ~WHITE,
    _BYTES >= 128,
    _BYTES == 10,
])
#: Shares of the kinds of bytes, the size, words by line, word length, distinct words, and words that end in a mark.
STRUCTURE = len(_KINDS) + 5


class Features(NamedTuple):
    """Values of each text's features; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def features_of(texts: Texts) -> Features:
    words = find_words(texts, WHITE)
    n = len(texts.offsets) - 1
    bucket = (word_hashes(texts, words) >> np.uint64(40)).astype(np.int64) % BUCKETS
    n_words = np.diff(words.bounds)
    text = np.repeat(np.arange(n), n_words)
    keys, counts = np.unique(text * BUCKETS + bucket, return_counts=True)
    text_of, index = keys // BUCKETS, keys % BUCKETS
    # A text's word values have the length 1 whatever its size.
    value = np.sqrt(counts / n_words[text_of]).astype(np.float32)
    bounds = np.searchsorted(text_of, np.arange(n + 1))

    sizes = np.maximum(np.diff(texts.offsets), 1)
    some = np.maximum(n_words, 1)
    sums = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])
    kinds = [sums(kind[texts.data], texts.offsets) for kind in _KINDS]
    marked = sums(~_ALPHANUMERIC[texts.data[words.ends - 1]], words.bounds)
    structure = np.stack([
        *[np.sqrt(k / sizes) for k in kinds],
        np.log1p(n_words) / 10,
        np.log1p(n_words / (kinds[-1] + 1)) / 5,
        (sizes / some) / 10,
        np.diff(bounds) / some,
        marked / some,
    ], axis=1).clip(0, 2).astype(np.float32)
    # Each text's structure stands behind its words.
    total = bounds + STRUCTURE * np.arange(n + 1)
    place = np.arange(len(index)) + STRUCTURE * text_of
    behind = (total[1:, None] - STRUCTURE + np.arange(STRUCTURE)).ravel()
    all_index, all_value = np.empty(total[-1], np.int64), np.empty(total[-1], np.float32)
    all_index[place], all_value[place] = index, value
    all_index[behind], all_value[behind] = np.tile(BUCKETS + np.arange(STRUCTURE), n), structure.ravel()
    return Features(all_index, all_value, total)


def _outputs(model: QualityModel, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Each text's output before the logistic curve, and its sums of factors."""
    index, value, bounds = features
    scaled = model.factors[index] * value[:, None]
    sums = np.add.reduceat(scaled, bounds[:-1])
    squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), bounds[:-1])
    linear = np.add.reduceat(model.weights[index] * value, bounds[:-1])
    return model.bias + linear + 0.5 * ((sums**2).sum(1) - squares), sums


def _rows(features: Features, rows: np.ndarray) -> Features:
    sizes = np.diff(features.bounds)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(features.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
    return Features(features.index[at], features.value[at], bounds)


def fit(sample: DataFrame) -> QualityModel:
    """Gradient descent on the log loss, with steps that shrink for features often seen.

    ``sample`` has ``number``, ``text`` and 0/1 ``label``. Tasks compute the features;
    a text has no more of them than there are buckets, however long it is.
    """

    def packed(texts: Texts) -> dict[str, object]:
        index, value, bounds = features_of(texts)
        return {"index": lists(index.astype(np.int16), bounds), "value": lists(value, bounds)}

    fields = T.StructType([T.StructField("index", T.ArrayType(T.ShortType())), T.StructField("value", T.ArrayType(T.FloatType()))])
    made = annotate(sample, packed, fields, keep=["number", "label"]).select("row.*", "index", "value").toArrow().sort_by("number")
    random = np.random.default_rng(11)
    n = BUCKETS + STRUCTURE
    model = QualityModel(0.0, np.zeros(n, np.float32), random.normal(0, 0.05, (n, FACTORS)).astype(np.float32))
    labels = made.column("label").to_numpy().astype(float)
    if len(set(labels)) < 2:
        return model._replace(bias=5.0 if labels.any() else -5.0, factors=np.zeros_like(model.factors))
    index, value = (made.column(c).combine_chunks() for c in ("index", "value"))
    sizes = index.value_lengths().to_numpy()
    features = Features(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
    model = model._replace(bias=float(np.log(labels.mean() / (1 - labels.mean()))))
    seen, seen_factors, seen_bias = np.full(n, 1e-2), np.full((n, FACTORS), 1e-2), 1e-2
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for at in range(0, len(order), BATCH_ROWS):
            rows = order[at : at + BATCH_ROWS]
            batch = _rows(features, rows)
            output, sums = _outputs(model, batch)
            slope = (sigmoid(output) - labels[rows]) / len(rows)
            each = np.repeat(slope, np.diff(batch.bounds)) * batch.value
            used, where = np.unique(batch.index, return_inverse=True)
            step = np.bincount(where, each) + 1e-5 * model.weights[used]
            pull = each[:, None] * (np.repeat(sums, np.diff(batch.bounds), axis=0) - model.factors[batch.index] * batch.value[:, None])
            turn = np.stack([np.bincount(where, pull[:, f]) for f in range(FACTORS)], axis=1) + 1e-5 * model.factors[used]
            seen[used] += step**2
            seen_factors[used] += turn**2
            seen_bias += slope.sum() ** 2
            model.weights[used] -= STEP * step / np.sqrt(seen[used])
            model.factors[used] -= STEP * turn / np.sqrt(seen_factors[used])
            model = model._replace(bias=float(model.bias - STEP * slope.sum() / np.sqrt(seen_bias)))
    return model


def score_texts(texts: Texts, model: QualityModel) -> np.ndarray:
    return sigmoid(_outputs(model, features_of(texts))[0]).astype(float)


def score(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns as ``row`` and its quality ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("score", T.DoubleType())])
    return annotate(docs, lambda texts: {"score": score_texts(texts, shared.value)}, fields, keep)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, by a model learnt from three quarters of the labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~in_fold(4, 2)).select("doc_id", F.col("quality").alias("label"))
    found = score(docs, fit(sample_labelled(docs, labels, SAMPLE_ROWS))).select("row.doc_id", "score")
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
