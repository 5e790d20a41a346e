"""Finds passages of benchmark items in documents.

Each piece of the corpus gets a full-text index (FM-index) over its words, and
all benchmark phrases are searched in it backwards at once. Where a phrase
occurs is located from sampled suffix positions, and overlapping occurrences are
merged into spans.

Words are runs of letters and digits with A-Z as a-z. A phrase is 13 consecutive
words of an item; an item with fewer words is one phrase. Null and empty texts
have no words and are never contaminated; items without words, or without an id,
are never found. Repeated documents are each searched; repeated items are each
reported.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.fm_index import FMIndex
from rhythmlake.llm.spans import NOT_ALPHANUMERIC, Texts, annotate, find_words, lists, text_bytes, word_hashes
from rhythmlake.sources.tables import read_table

PHRASE_WORDS = 13
#: A document is contaminated from one hit word in so many.
CLEAN_SHARE = 20
#: Benchmark text that is broadcast at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
        T.StructField("items", T.ArrayType(T.LongType())),
    ]
)


class Phrases(NamedTuple):
    """Distinct phrases as word ids (1 upwards, padded with 0) and the items that hold them."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


def phrases_of(item_ids: np.ndarray, texts: pa.Array, size: int = PHRASE_WORDS) -> Phrases:
    source = text_bytes(texts)
    found = find_words(source, NOT_ALPHANUMERIC)
    vocabulary, words = np.unique(word_hashes(source, found), return_inverse=True)
    counts = np.diff(found.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), made)
    first = found.bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(made) - made, made)
    at = np.arange(size)
    rows = np.where(at < counts[item][:, None], np.concatenate([words + 1, np.zeros(size, np.int64)])[first[:, None] + at], 0)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(which, kind="stable")
    bounds = np.searchsorted(which[order], np.arange(len(rows) + 1))
    return Phrases(vocabulary, rows, (rows > 0).sum(1), item_ids[item[order]], bounds)


def _structs(spans: np.ndarray, bounds: np.ndarray) -> pa.Array:
    values = pa.StructArray.from_arrays([pa.array(spans[:, i].astype(np.int32)) for i in range(2)], ["begin", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def find_phrases(texts: Texts, phrases: Phrases) -> dict[str, object]:
    """For each text its word count, the merged spans of words that phrases cover, and the items that hold them."""
    found = find_words(texts, NOT_ALPHANUMERIC)
    n, n_texts = len(found.starts), len(texts.offsets) - 1
    empty = np.zeros(n_texts + 1, np.int64)
    nothing = {"n_words": np.diff(found.bounds), "spans": _structs(np.empty((0, 2), np.int64), empty), "items": lists(np.empty(0, np.int64), empty)}
    if not n or not len(phrases.words):
        return nothing
    hashes = word_hashes(texts, found)
    near = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[near] == hashes, near + 1, 0)
    # A word that no phrase holds ends a stretch, as a text's end does. Stretches
    # shorter than the shortest phrase can't hold one and are left out.
    stretch_begins = symbols > 0
    stretch_begins[1:] &= symbols[:-1] == 0
    stretch_begins[found.bounds[:-1][found.bounds[:-1] < n]] = True
    begins = np.flatnonzero(stretch_begins & (symbols > 0))
    gaps = np.flatnonzero(np.concatenate([(symbols == 0) | stretch_begins, [True]]))
    ends = gaps[np.searchsorted(gaps, begins, "right")]
    long = ends - begins >= phrases.lengths.min()
    begins, sizes = begins[long], (ends - begins)[long]
    if not len(begins):
        return nothing
    # The sequence: a break, then each stretch with a break after it.
    to = 1 + np.cumsum(sizes + 1) - (sizes + 1)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place, word = np.repeat(to, sizes) + within, np.repeat(begins, sizes) + within
    sequence = np.zeros(to[-1] + sizes[-1] + 1, np.int64)
    sequence[place] = symbols[word]
    source = np.zeros(len(sequence), np.int64)
    source[place] = word
    index = FMIndex(sequence, len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.lengths)
    counts = high - low
    if not counts.any():
        return nothing
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(phrase))
    at = source[index.locate(rows)]

    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[phrase], -1)
    hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    begin = hit[1:-1] & ~hit[:-2]
    end = hit[1:-1] & ~hit[2:]
    inner = found.bounds[1:-1][(found.bounds[1:-1] > 0) & (found.bounds[1:-1] < n)]
    begin[inner] |= hit[1:-1][inner]
    end[inner - 1] |= hit[1:-1][inner - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    span_bounds = np.searchsorted(begin, found.bounds)
    own = np.repeat(np.arange(n_texts), np.diff(span_bounds))
    spans = np.stack([begin, end], 1) - found.bounds[own][:, None]

    text = np.searchsorted(found.bounds, at, "right") - 1
    pairs = np.unique(np.stack([text, phrase], 1), axis=0)
    many = np.diff(phrases.bounds)[pairs[:, 1]]
    item = phrases.items[np.repeat(phrases.bounds[pairs[:, 1]] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
    held = np.unique(np.stack([np.repeat(pairs[:, 0], many), item], 1), axis=0)
    return nothing | {
        "spans": _structs(spans, span_bounds),
        "items": lists(held[:, 1].copy(), np.searchsorted(held[:, 0], np.arange(n_texts + 1))),
    }


def _merged(spans: Column) -> Column:
    """Sorted spans with those that meet or overlap as one."""
    empty = F.array().cast(FOUND["spans"].dataType)

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["begin"]), F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        )

    return F.aggregate(F.array_sort(spans), empty, add)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] | list[str] = ("doc_id",), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark passages lie in each document.

    Returns for each row of ``docs``: ``row`` (its ``keep`` columns), ``n_words``,
    ``spans`` (ascending, disjoint structs of ``begin`` and ``end``, in words),
    ``n_hit`` (words in them), ``items`` (distinct ids of the items found) and
    ``contaminated`` (a twentieth of the words or more are hit). The benchmark
    is broadcast in blocks of a bounded size, with one search for each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    found = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        docs["text"].alias("text"),
        F.array().cast(FOUND["spans"].dataType).alias("spans"),
        F.array().cast(FOUND["items"].dataType).alias("items"),
    )
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).toArrow().combine_chunks()
        texts = pa.concat_arrays([pa.array([], pa.string()), *[c.cast(pa.string()) for c in block.column("text").chunks]])
        shared = spark.sparkContext.broadcast(phrases_of(block.column("item_id").to_numpy(), texts))
        rest = ["text"] if k < n_blocks - 1 else []
        found = annotate(found, lambda texts, shared=shared: find_phrases(texts, shared.value), FOUND, keep=["row", "spans", "items", *rest]).select(
            "row.row",
            "n_words",
            F.concat("row.spans", "spans").alias("spans"),
            F.concat("row.items", "items").alias("items"),
            *[f"row.{c}" for c in rest],
        )
    if n_blocks > 1:
        found = found.withColumn("spans", _merged(F.col("spans")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (CLEAN_SHARE * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items they come from."""
    found = benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated", "spans"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    return benchmark_passages(docs, benchmark, keep=docs.columns).where(~F.col("contaminated")).select("row.*")
