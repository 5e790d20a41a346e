"""Names the language of documents with a convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; each
filter's largest response in a window goes into a softmax over the languages.
All windows of a text are looked at and their evidence is averaged.

Only the text is looked at. Null texts and texts without a letter are ``und``
with score 0, and so is every text if there is nothing to learn from. Repeated
rows get equal answers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.labelled import in_fold, sample_labelled
from rhythmlake.llm.spans import LOWER, Texts, annotate, binaries
from rhythmlake.sources.tables import read_table

#: The network learns from so many documents of each language at most, and so many windows of each.
SAMPLE_ROWS, SAMPLE_WINDOWS = 1000, 4
WINDOW_BYTES = 256
WIDTHS, FILTERS = (2, 3, 4), 8
#: Windows taken through the network at a time.
BATCH_WINDOWS = 128
EPOCHS, STEP = 6, 0.01
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``filters[k][j]`` has each byte's weights at place ``j`` of the filters of ``WIDTHS[k]`` bytes."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def window_bounds(texts: Texts) -> np.ndarray:
    """The texts' bounds in the list of all their windows; each text has one at least."""
    return np.concatenate([[0], np.cumsum(np.maximum(1, -(-np.diff(texts.offsets) // WINDOW_BYTES)))])


def windows_of(texts: Texts, bounds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen windows as rows of bytes with A-Z as a-z, zeros behind a text's end.

    A window ends with the first bytes of the next, so every run of bytes as
    wide as a filter lies in one.
    """
    text = np.searchsorted(bounds, chosen, "right") - 1
    at = (texts.offsets[text] + (chosen - bounds[text]) * WINDOW_BYTES)[:, None] + np.arange(WINDOW_BYTES + max(WIDTHS) - 1)
    inside = at < texts.offsets[text + 1][:, None]
    out = np.zeros(at.shape, np.uint8)
    out[inside] = LOWER[texts.data[at[inside]]]
    return out


def _responses(filters: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Every filter's response at every place of each window."""
    return np.concatenate(
        [sum(table[j][windows[:, j : j + WINDOW_BYTES]] for j in range(width)) for width, table in zip(WIDTHS, filters)], axis=2
    )


def _sample_windows(texts: Texts) -> dict[str, object]:
    """A few windows from all over each text."""
    bounds = window_bounds(texts)
    counts = np.diff(bounds)
    taken = np.minimum(counts, SAMPLE_WINDOWS)
    ends = np.concatenate([[0], np.cumsum(taken)])
    nth = np.arange(ends[-1]) - np.repeat(ends[:-1], taken)
    windows = windows_of(texts, bounds, np.repeat(bounds[:-1], taken) + nth * np.repeat(counts, taken) // np.repeat(taken, taken))
    return {"windows": binaries(windows.ravel(), ends * windows.shape[1])}


def fit(sample: DataFrame) -> LanguageModel:
    """Adam on the cross entropy of windows; languages are weighted alike. ``sample`` has ``number``, ``text`` and ``label``."""
    fields = T.StructType([T.StructField("windows", T.BinaryType())])
    made = annotate(sample, _sample_windows, fields, keep=["number", "label"]).select("row.*", "windows").toArrow().sort_by("number")
    named = made.column("label").to_pylist()
    languages = sorted(set(named))
    random = np.random.default_rng(5)
    n = len(WIDTHS) * FILTERS
    filters = [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    output, bias = random.normal(0, 0.1, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    if not languages:
        return LanguageModel(languages, filters, output, bias)
    windows = np.frombuffer(b"".join(made.column("windows").to_pylist()), np.uint8).reshape(-1, WINDOW_BYTES + max(WIDTHS) - 1)
    counts = [len(w) // windows.shape[1] for w in made.column("windows").to_pylist()]
    label = np.repeat(np.searchsorted(languages, named), counts)
    chosen = np.arange(len(windows))
    weight = (len(chosen) / np.maximum(np.bincount(label, minlength=len(languages)), 1) / len(languages)).clip(0, 10)
    parts = [*filters, output, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    turn = 0
    for _ in range(EPOCHS):
        chosen = random.permutation(chosen)
        for low in range(0, len(chosen), BATCH_WINDOWS):
            rows = chosen[low : low + BATCH_WINDOWS]
            batch, each = windows[rows], np.arange(len(rows))
            responses = _responses(filters, batch)
            top = responses.argmax(1)
            pooled = np.maximum(np.take_along_axis(responses, top[:, None], 1)[:, 0], 0)
            logits = pooled @ output + bias
            slope = np.exp(logits - logits.max(1, keepdims=True))
            slope /= slope.sum(1, keepdims=True)
            slope[each, label[rows]] -= 1
            slope *= (weight[label[rows]] / len(rows))[:, None]
            back = (slope @ output.T) * (pooled > 0)
            steps = []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                step = np.zeros_like(filters[k])
                for j in range(width):
                    np.add.at(step[j], (batch[each[:, None], top[:, own] + j], np.arange(FILTERS)), back[:, own])
                steps.append(step)
            turn += 1
            for p, g, (m, v) in zip(parts, [*steps, pooled.T @ slope, slope.sum(0)], moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= STEP * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    return LanguageModel(languages, filters, output, bias)


def _pair_tables(filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filters' first two bytes, the third of three, and the last two of four, each looked up at once."""
    two, three, four = filters
    pair = lambda a, b: (a[:, None] + b[None]).reshape(256 * 256, FILTERS)
    return np.concatenate([pair(*two), pair(three[0], three[1]), pair(four[0], four[1])], axis=1), three[2], pair(four[2], four[3])


def predict_texts(texts: Texts, model: LanguageModel) -> dict[str, object]:
    """The likeliest language of each text and its probability."""
    n = len(texts.offsets) - 1
    if not model.languages:
        return {"lang": [UNKNOWN] * n, "score": np.zeros(n)}
    first, third, last = _pair_tables(model.filters)
    bounds = window_bounds(texts)
    logits = np.empty((bounds[-1], len(model.languages)))
    for low in range(0, bounds[-1], BATCH_WINDOWS):
        batch = windows_of(texts, bounds, np.arange(low, min(low + BATCH_WINDOWS, bounds[-1])))
        pairs = batch[:, :-1].astype(np.int64) * 256 + batch[:, 1:]
        responses = first[pairs[:, :WINDOW_BYTES]]
        responses[:, :, FILTERS : 2 * FILTERS] += third[batch[:, 2 : 2 + WINDOW_BYTES]]
        responses[:, :, 2 * FILTERS :] += last[pairs[:, 2 : 2 + WINDOW_BYTES]]
        logits[low : low + BATCH_WINDOWS] = np.maximum(responses.max(1), 0) @ model.output + model.bias
    mean = np.add.reduceat(logits, bounds[:-1]) / np.diff(bounds)[:, None]
    share = np.exp(mean - mean.max(1, keepdims=True))
    share /= share.sum(1, keepdims=True)
    return {"lang": np.array(model.languages, object)[share.argmax(1)], "score": share.max(1)}


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns as ``row``, its language ``lang`` and the ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["text"].alias("text"), F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = annotate(source, lambda texts: predict_texts(texts, shared.value), fields, keep=["row", "letters"])
    return found.select(
        "row.row",
        F.when(F.col("row.letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang"),
        F.when(F.col("row.letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, by a network that learnt from four fifths of those that name theirs."""
    docs = read_table(spark, tables, "documents")
    named = docs.where(~in_fold(5, 0)).select("doc_id", F.col("lang").alias("label"))
    found = predict(docs, fit(sample_labelled(docs, named, SAMPLE_ROWS))).select("row.doc_id", "lang", "score")
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score")
