"""Removes passages that an earlier document, or an earlier place, already holds.

Lines are hashed in overlapping windows of three. A window that occurs more than
once in the whole corpus stays where it occurs first, by document id and
position; at every later place it is repeated. Repeated windows that follow one
another make a stretch, and the lines of a stretch are cut if they have 10 words
or more: shorter phrases repeat by chance.

A line ends at a line break. Prose often comes with whole paragraphs in one line,
so a line also ends before a word whose hash is the smallest among its neighbours,
where the first words of sentences come before all others. The words themselves
decide, so a passage is divided alike wherever it stands. In scripts without
spaces each character counts as a word.

A text of one or two lines is a single window. Of a line repeated over and over
one copy is left. Null texts stay null, empty texts stay empty, a text whose lines
all came earlier becomes empty; rows that repeat a document id and its text count
as one document. Rows without an id come last in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.spans import WHITE, Texts, Words, annotate, find_words, hash_spans, lists, pieces, shingle_hashes
from rhythmlake.sources.tables import read_table

WINDOW_LINES = 3
#: A line ends before a word with the smallest hash among so many words on either side.
NEIGHBOURS = 3
LEAST_WORDS = 10

_STOPS = np.isin(np.arange(256), list(b".!?"))


def _find_units(texts: Texts) -> Words:
    """Words, and in Chinese, Japanese, Thai and Lao single characters."""
    words = find_words(texts, WHITE)
    data = texts.data
    after = np.append(data[1:], np.uint8(0))
    single = np.flatnonzero(((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)))
    if not len(single):
        return words
    starts = np.union1d(words.starts, single)
    word_ends = words.ends[np.searchsorted(words.starts, starts, "right") - 1]
    return Words(starts, np.minimum(word_ends, np.append(starts[1:], len(data))), np.searchsorted(starts, texts.offsets))


def _smallest(ranks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word's rank is the smallest among its neighbours between two line breaks."""
    at = np.arange(len(ranks)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds)) * NEIGHBOURS
    apart = np.full(len(ranks) + len(bounds) * NEIGHBOURS, np.iinfo(np.uint64).max, np.uint64)
    apart[at] = ranks
    least = ranks.copy()
    for k in range(1, NEIGHBOURS + 1):
        np.minimum(least, apart[at - k], out=least)
        np.minimum(least, apart[at + k], out=least)
    return least == ranks


def find_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each line begins and ends (in bytes, without white space around it), its words, and the texts' bounds in lines."""
    data = texts.data
    words = _find_units(texts)
    n = len(words.starts)
    if not n:
        return words.starts, words.ends, words.starts, words.bounds
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    begins = np.ones(n, bool)
    begins[1:] = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    begins[words.bounds[:-1][words.bounds[:-1] < n]] = True
    # The first words of paragraphs and sentences come before all others.
    leads = begins.copy()
    leads[1:] |= _STOPS[data[words.ends[:-1] - 1]]
    ranks = hash_spans(data, words.starts, words.ends) >> np.uint64(1)
    ranks[~leads] |= np.uint64(1 << 63)
    begins |= _smallest(ranks, np.append(np.flatnonzero(begins), n))
    first = np.flatnonzero(begins)
    last = np.append(first[1:], n) - 1
    return words.starts[first], words.ends[last], last - first + 1, np.searchsorted(first, words.bounds)


def _windows(texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each window of lines, the texts' bounds in them, and whether the window is its text's first of that hash."""
    hashes, window_bounds = shingle_hashes(hash_spans(texts.data, starts, ends), bounds, WINDOW_LINES)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(window_bounds))
    order = np.lexsort((hashes, text))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    new = np.ones(len(hashes), bool)
    new[order[1:][same]] = False
    return hashes.view(np.int64), window_bounds, new


def window_hashes(texts: Texts) -> dict[str, object]:
    """The different hashes of each text's windows of lines."""
    starts, ends, _, bounds = find_lines(texts)
    hashes, window_bounds, new = _windows(texts, starts, ends, bounds)
    return {"windows": lists(hashes[new], np.concatenate([[0], np.cumsum(new)])[window_bounds])}


def cut_repeats(texts: Texts, earlier: list[np.ndarray | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text without its repeated stretches; how many lines it had and lost.

    ``earlier`` has the hashes of each text's windows that earlier documents hold.
    """
    starts, ends, n_words, bounds = find_lines(texts)
    hashes, window_bounds, new = _windows(texts, starts, ends, bounds)
    sums = np.concatenate([[0], np.cumsum(n_words)])
    out: list[str] = []
    lost = np.zeros(len(earlier), np.int64)
    for i, known in enumerate(earlier):
        begin, end = texts.offsets[i], texts.offsets[i + 1]
        raw = texts.data[begin:end]
        own = slice(window_bounds[i], window_bounds[i + 1])
        repeated = ~new[own] if known is None else ~new[own] | np.isin(hashes[own], known)
        if repeated.any():
            low, n = bounds[i], bounds[i + 1] - bounds[i]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
            gone = np.zeros(n, bool)
            for a, b in zip(edges[::2], np.minimum(edges[1::2] + WINDOW_LINES - 1, n)):
                if sums[low + b] - sums[low + a] >= LEAST_WORDS:
                    gone[a:b] = True
            lost[i] = gone.sum()
            # A line goes with the white space behind it.
            edges = np.concatenate([[begin], starts[low + 1 : low + n], [end]]) - begin
            raw = raw[np.repeat(~gone, np.diff(edges))]
        out.append(raw.tobytes().decode())
    return out, np.diff(bounds), lost


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row's columns but for its text as ``row``, its ``cleaned`` text, and its ``n_lines`` and ``n_removed`` lines."""
    # One number that sorts by id and then by text: numbers are aggregated by hashing, structs only by sorting.
    number = F.coalesce(docs["doc_id"].cast("decimal(20,0)"), F.lit(str(2**63)).cast("decimal(20,0)"))
    key = (number * F.lit(2**32).cast("decimal(10,0)") + F.hash(docs["text"])).cast("decimal(38,0)")
    windows = T.StructType([T.StructField("windows", T.ArrayType(T.LongType()))])
    places = annotate(docs.select(key.alias("key"), "text").where("text is not null"), window_hashes, windows, keep=["key"])
    places = places.select("row.key", F.explode("windows").alias("window"))
    # Repeated rows of one document have equal keys, so they aren't later than each other.
    repeated = places.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    later = places.join(repeated.select("window", "first"), "window").where("key > first")
    earlier = later.groupBy("key").agg(F.collect_set("window").alias("earlier"))
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")
    joined = docs.select(row, "text", key.alias("key")).join(earlier, "key", "left")

    schema = T.StructType(
        [
            joined.schema["row"],
            T.StructField("cleaned", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    return joined.select("row", "text", "earlier").mapInArrow(_cleaned, schema)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches, "text"):
        earlier = [x.values.to_numpy() if x.is_valid else None for x in batch.column("earlier")]
        cleaned, n_lines, lost = cut_repeats(texts, earlier)
        whole = pa.array(cleaned, pa.string(), mask=np.asarray(batch.column("text").is_null()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), whole, pa.array(n_lines), pa.array(lost)], ["row", "cleaned", "n_lines", "n_removed"])


def cleaned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that came earlier in the corpus."""
    found = remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("cleaned").alias("text"), "n_lines", "n_removed")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts and ``n_chars`` to match."""
    found = remove_repeats(docs)
    changed = {"text": F.col("cleaned"), "n_chars": F.when(F.col("n_removed") > 0, F.length("cleaned")).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"row.{c}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
