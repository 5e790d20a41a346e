"""Fingerprints of texts by the phrases that a Lempel-Ziv compressor would store.

A text is parsed from left to right into phrases: each is the shortest piece
that hasn't been a phrase yet. Texts that compress well together have many
phrases in common. The phrases are hashed into bins, and the smallest hash of each
bin makes the fingerprint; the share of equal bins estimates the share of common
phrases.

Equal texts have equal fingerprints. A null text is an empty one, whose
fingerprint has only empty bins; two of them are alike, and unlike any other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.spans import PIECE_BYTES, hash_spans, pieces

BINS = 128
#: Stands for a bin without a phrase.
EMPTY = 0xFFFF


def phrase_ends(data: bytes) -> list[int]:
    """Where each phrase of the text ends.

    Every beginning of a phrase has been a phrase before, so the length can be
    found from a guess, upwards or downwards; the last phrase's length is one.
    """
    seen: set[bytes] = set()
    ends = []
    start, size, n = 0, 1, len(data)
    while start < n:
        end = min(start + size, n)
        phrase = data[start:end]
        if phrase in seen:
            while end < n:
                end += 1
                phrase = data[start:end]
                if phrase not in seen:
                    break
        else:
            while end - start > 1:
                shorter = data[start : end - 1]
                if shorter in seen:
                    break
                phrase = shorter
                end -= 1
        seen.add(phrase)
        ends.append(end)
        size = end - start
        start = end
    return ends


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of ``BINS`` 16-bit values for each text."""
    out = np.full(len(texts) * BINS, np.iinfo(np.uint64).max, np.uint64)
    ends = [np.array(phrase_ends(text), np.int64) for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    counts = [len(e) for e in ends]
    if sum(counts):
        end = np.concatenate(ends) + np.repeat(offsets[:-1], counts)
        hashes = hash_spans(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], end[:-1]]), end)
        row = np.repeat(np.arange(len(texts)), counts)
        np.minimum.at(out, row * BINS + (hashes >> np.uint64(57)).astype(np.int64), hashes & np.uint64(2**57 - 1))
    values = np.where(out == np.iinfo(np.uint64).max, np.uint64(EMPTY), out % np.uint64(EMPTY))
    return values.astype(">u2").reshape(-1, BINS)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal bins among those that either text fills; 1 for two empty texts."""
    filled = (one != EMPTY) | (other != EMPTY)
    return np.where(filled.any(1), ((one == other) & filled).sum(1) / np.maximum(filled.sum(1), 1), 1.0)


def fingerprint_texts(
    docs: DataFrame, columns: list[str], compare: list[tuple[str, str]] | None = None, keep: tuple[str, ...] | list[str] = ("doc_id",)
) -> DataFrame:
    """The fingerprints of one or more text columns, and how alike pairs of these columns are.

    Returns ``row`` (the ``keep`` columns), ``fingerprints`` (hexadecimal, in the
    order of ``columns``) and ``likeness`` (0 to 1, in the order of ``compare``).
    """
    compare = compare or []
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), *[F.coalesce(docs[c], F.lit("")).alias(f"text{i}") for i, c in enumerate(columns)])
    schema = T.StructType(
        [source.schema["row"], T.StructField("fingerprints", T.ArrayType(T.StringType())), T.StructField("likeness", T.ArrayType(T.DoubleType()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in pieces(batches, "text0", PIECE_BYTES // 4):
            # A text that occurs several times in a batch is parsed once.
            places: dict[bytes, int] = {}
            at = [[places.setdefault(t, len(places)) for t in batch.column(f"text{i}").cast(pa.binary()).to_pylist()] for i in range(len(columns))]
            made = fingerprints(list(places))
            hexadecimal = [row.tobytes().hex() for row in made]
            near = [likeness(made[at[columns.index(a)]], made[at[columns.index(b)]]) for a, b in compare]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array([[hexadecimal[k] for k in row] for row in zip(*at)], pa.list_(pa.string())),
                    pa.array(list(np.stack(near, axis=1)) if near else [[]] * batch.num_rows, pa.list_(pa.float64())),
                ],
                schema.names,
            )

    return source.mapInArrow(run, schema)
