"""Scores documents for toxicity with a language model of toxic and one of ordinary text.

Both are Kneser-Ney models of word pairs with shared backoff counts. Toxicity is
mostly a few words in a long text, so log-likelihoods are compared passage by
passage and divided by the passage's length: the document's strongest passages of
1, 4 and 16 words make its score, through a logistic curve fitted on texts that the
models hadn't seen. A second pair of models reads only the beginnings of words: inflected
and compound forms of an insult are rare each, but begin alike. Words and pairs that
differ between the classes by no more than chance don't speak for either.

Words are runs of letters and digits with A-Z as a-z; those that few labelled texts
hold count as one word. Tasks count the words and pairs of the labelled texts, so
very long texts only take longer. Null and empty texts, and those without words, get the
score of a text without evidence. Repeated rows get equal scores. Without toxic or
without ordinary examples every text gets the same score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm import kneser_ney
from rhythmlake.llm.labelled import fit_logistic, in_fold, sample_labelled, sigmoid
from rhythmlake.llm.spans import NOT_ALPHANUMERIC, Texts, Words, annotate, find_words, lists, word_hashes
from rhythmlake.session import shared_dir
from rhythmlake.sources.tables import read_table

#: The models learn from so many toxic and so many ordinary documents at most.
SAMPLE_ROWS = 4000
#: Words that so many of these documents hold are told apart, the most frequent ones up to a limit; and so are pairs.
LEAST_TEXTS, MOST_WORDS, MOST_PAIRS = 2, 100_000, 200_000
PASSAGE_WORDS = (1, 4, 16)
#: The models read whole words, and words cut to so many bytes.
WORD_BYTES = (None, 5)
THRESHOLD = 0.5
#: The share of toxic documents that the scores assume.
PRIOR = 0.1
FOLDS = 3
#: Numbers of all rarer words and of a text's beginning; those of the vocabulary follow.
OTHER, BEGINNING = 0, 1


class ToxicityModel(NamedTuple):
    """A vocabulary and models for each of ``WORD_BYTES``, and the curve's weights."""

    vocabularies: list[np.ndarray]
    models: list[kneser_ney.ClassModels]
    weights: np.ndarray


def _words(texts: Texts, size: int | None) -> Words:
    found = find_words(texts, NOT_ALPHANUMERIC)
    return found if size is None else found._replace(ends=np.minimum(found.ends, found.starts + size))


def _numbered(texts: Texts, vocabulary: np.ndarray, size: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, the number of the word before it, and the texts' bounds."""
    found = _words(texts, size)
    hashes = word_hashes(texts, found)
    word = np.full(len(hashes), OTHER)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        word = np.where(vocabulary[at] == hashes, at + BEGINNING + 1, OTHER)
    before = np.concatenate([[BEGINNING], word[:-1]])[: len(word)]
    before[found.bounds[:-1][found.bounds[:-1] < len(word)]] = BEGINNING
    return before, word, found.bounds


def _distinct(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The different values of each text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return lists(values[new].view(np.int64), np.searchsorted(text[new], np.arange(len(bounds))))


def strongest_passages(ratios: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the largest mean log ratio of its passages of each length; 0 without words."""
    sums = np.concatenate([[0], np.cumsum(ratios)])
    at = np.arange(len(ratios))
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    full = np.diff(bounds) > 0
    out = np.zeros((len(full), len(PASSAGE_WORDS)))
    if full.any():
        for k, n in enumerate(PASSAGE_WORDS):
            # A passage that the text's end cuts short counts as one with neutral words behind it.
            out[full, k] = np.maximum.reduceat((sums[np.minimum(at + n, text_end)] - sums[at]) / n, bounds[:-1][full])
    return out


def _features(texts: Texts, vocabularies: list[np.ndarray], models: list[kneser_ney.ClassModels]) -> np.ndarray:
    out = []
    for size, vocabulary, own in zip(WORD_BYTES, vocabularies, models):
        before, word, bounds = _numbered(texts, vocabulary, size)
        out.append(strongest_passages(kneser_ney.log_ratios(own, before, word), bounds))
    return np.concatenate(out, axis=1)


def _vocabulary(sample: DataFrame, size: int | None = None) -> np.ndarray:
    """Hashes of the words to tell apart, in ascending order."""

    def words(texts: Texts) -> dict[str, object]:
        found = _words(texts, size)
        return {"words": _distinct(word_hashes(texts, found), found.bounds)}

    found = annotate(sample, words, T.StructType([T.StructField("words", T.ArrayType(T.LongType()))]), keep=["number"])
    counts = found.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    chosen = counts.where(F.col("texts") >= LEAST_TEXTS).orderBy(F.desc("texts"), "word").limit(MOST_WORDS)
    return np.sort(chosen.select("word").toArrow().column("word").to_numpy().view(np.uint64))


def _pair_counts(sample: DataFrame, vocabulary: np.ndarray, size: int | None = None) -> list[kneser_ney.PairCounts]:
    """Counts without each of the folds, and at last those of all texts."""
    n = len(vocabulary) + BEGINNING + 1
    shared = sample.sparkSession.sparkContext.broadcast(vocabulary)

    def pairs_of(texts: Texts) -> dict[str, object]:
        before, word, bounds = _numbered(texts, shared.value, size)
        return {"pairs": _distinct(before * n + word, bounds)}

    found = annotate(sample, pairs_of, T.StructType([T.StructField("pairs", T.ArrayType(T.LongType()))]), keep=["label", "fold"])
    each = found.select("row.*", F.explode("pairs").alias("pair"))
    sides = [(c, k) for k in range(FOLDS + 1) for c in (0, 1)]
    counted = [F.count_if((F.col("label") == c) & (F.col("fold") != k)).alias(f"n{c}_{k}") for c, k in sides]
    shared_dir(sample.sparkSession)
    pairs = each.groupBy("pair").agg(*counted).checkpoint()
    total = F.col(f"n0_{FOLDS}") + F.col(f"n1_{FOLDS}")
    often = pairs.where(total > kneser_ney.PAIR_DISCOUNT).orderBy(total.desc(), "pair").limit(MOST_PAIRS).toArrow().sort_by("pair")
    either = [F.count_if(F.col(f"n0_{k}") + F.col(f"n1_{k}") > 0).alias(f"n_{k}") for k in range(FOLDS + 1)]
    seconds = pairs.groupBy((F.col("pair") % n).alias("word")).agg(*[F.count_if(F.col(f"n{c}_{k}") > 0).alias(f"n{c}_{k}") for c, k in sides], *either).toArrow()
    firsts = pairs.groupBy(F.expr(f"pair div {n}").alias("word")).agg(*[F.sum(f"n{c}_{k}").alias(f"n{c}_{k}") for c, k in sides]).toArrow()

    def by_word(table: pa.Table, column: str) -> np.ndarray:
        out = np.zeros(n)
        out[table.column("word").to_numpy()] = table.column(column).to_numpy()
        return out

    return [
        kneser_ney.PairCounts(
            np.stack([by_word(seconds, f"n{c}_{k}") for c in (0, 1)]),
            by_word(seconds, f"n_{k}"),
            np.stack([by_word(firsts, f"n{c}_{k}") for c in (0, 1)]),
            often.column("pair").to_numpy(),
            np.stack([often.column(f"n{c}_{k}").to_numpy() for c in (0, 1)]),
        )
        for k in range(FOLDS + 1)
    ]


def fit(sample: DataFrame) -> ToxicityModel:
    """Models from ``number``, ``text`` and 0/1 ``label``; the curve is fitted on folds left out of the counts."""
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("number"), F.lit(FOLDS)))
    vocabularies = [_vocabulary(sample, size) for size in WORD_BYTES]
    fitted_models = [
        [kneser_ney.fit(kneser_ney.without_chance(counts)) for counts in _pair_counts(sample, v, size)] for size, v in zip(WORD_BYTES, vocabularies)
    ]
    *parts, models = [list(part) for part in zip(*fitted_models)]
    shared = sample.sparkSession.sparkContext.broadcast((vocabularies, parts))
    n_features = len(WORD_BYTES) * len(PASSAGE_WORDS)

    def unseen(texts: Texts) -> dict[str, object]:
        vocabularies, parts = shared.value
        features = np.stack([_features(texts, vocabularies, part) for part in parts], axis=1)
        return {"features": lists(features.ravel(), FOLDS * n_features * np.arange(len(features) + 1))}

    found = annotate(sample, unseen, T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))]), keep=["label", "fold"])
    made = found.select("row.*", "features").toArrow()
    features = made.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FOLDS, n_features)
    features = features[np.arange(len(features)), made.column("fold").to_numpy()]
    return ToxicityModel(vocabularies, models, fit_logistic(features, made.column("label").to_numpy().astype(float), PRIOR))


def score_texts(texts: Texts, model: ToxicityModel) -> np.ndarray:
    return sigmoid(_features(texts, model.vocabularies, model.models) @ model.weights[:-1] + model.weights[-1])


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns as ``row`` and its toxicity ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("score", T.DoubleType())])
    return annotate(docs, lambda texts: {"score": score_texts(texts, shared.value)}, fields, keep)


def fitted(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of labelled documents outside the held-out fifth."""
    return fit(sample_labelled(docs, labels.where(~in_fold(5, 0)).select("doc_id", F.col("toxic").alias("label")), SAMPLE_ROWS))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by models learnt from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    found = score(docs, fitted(docs, read_table(spark, tables, "labels"))).select("row.doc_id", "score")
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, unchanged."""
    return score(docs, fitted(docs, labels), keep=docs.columns).where(F.col("score") < THRESHOLD).select("row.*")
