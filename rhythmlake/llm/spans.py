"""Words of whole texts as NumPy arrays of byte positions and 64-bit hashes.

Texts arrive from Spark as Arrow batches. All texts of a batch are scanned at
once as one byte array, so the cost per word is a few array operations and no
Python object is made for it. Every separator used here is an ASCII byte, which
never occurs inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at a time; a longer text is handled alone.
PIECE_BYTES = 4 << 20
#: Bytes whose positional products are held at a time while hashing.
HASH_BYTES = 1 << 20

_BYTES = np.arange(256)
#: White space of the ASCII range: space, tab to carriage return.
WHITE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~(
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
)
#: Each byte with A-Z as a-z.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 5
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """The bytes of a batch of texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte positions of words; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> Texts:
    """A string column's bytes; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def find_words(texts: Texts, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that ``separators`` (by byte value) doesn't mark, within each text."""
    data, offsets = texts
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & (~inside[1:] | edges[1:])
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, offsets))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, HASH_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            _POWERS[name] = np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64).cumprod()])
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for ascending spans.

    A polynomial of the bytes' random values: with running sums over the bytes,
    each span costs one difference, however long it is.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        piece = data[base : ends[to - 1]]
        up, down = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        begin = starts[at:to] - base
        out[at:to] = (sums[ends[at:to] - base] - sums[begin]) * down[begin]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def lowered(values: np.ndarray = _VALUES) -> np.ndarray:
    """Byte values under which A-Z hash as a-z."""
    return values[LOWER]


_LOWERED = lowered()


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """Hashes of the words with A-Z as a-z."""
    return hash_spans(texts.data, words.starts, words.ends, _LOWERED)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words and their bounds.

    A text with fewer words, but not none, has one run of all of them.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        step = (out ^ padded[first + i]) * np.uint64(_BASE)
        out = np.where(i < length, step ^ (step >> np.uint64(29)), out)
    return mix(out), out_bounds


def pieces(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES, within: str | None = None
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of Arrow batches that hold at most ``limit`` bytes of text, or one text.

    ``within`` names the struct whose field ``column`` is.
    """
    for batch in batches:
        texts = text_bytes(batch.column(within).field(column) if within else batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + limit, "right")) - 1)
            offsets = texts.offsets[at : to + 1]
            yield batch.slice(at, to - at), Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            at = to


def annotate(
    docs: DataFrame,
    compute: Callable[[Texts], dict[str, object]],
    fields: T.StructType,
    keep: tuple[str, ...] | list[str] = ("doc_id",),
    text: str = "text",
    limit: int = PIECE_BYTES,
) -> DataFrame:
    """One row per document: column ``row`` with the ``keep`` columns, and what ``compute`` says of its text.

    ``compute`` gets a piece of texts and returns an array for each of
    ``fields``. The kept columns travel in a struct, so their names can't clash
    with the new ones. A kept text isn't sent to the tasks' Python a second time.
    """
    source = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), *([] if text in keep else [docs[text].alias("text")]))
    column, within = (text, "row") if text in keep else ("text", None)
    schema = T.StructType([source.schema["row"], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, column, limit, within):
            made = compute(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(made[f.name]) for f in fields.fields]], ["row", *fields.names]
            )

    return source.mapInArrow(run, schema)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list for each text from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The little-endian bytes of each text's values as an Arrow binary."""
    offsets = (np.asarray(bounds) * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )
