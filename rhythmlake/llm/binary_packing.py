"""Packs documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are the powers of two
that add up to n, the longest first and none over the sequence length. Each
piece is a sequence of its own, so no sequence crosses documents and none needs
padding; pieces of equal length form a bucket, from which batches are drawn.

Words are encoded once as long as a worker remembers them, and their ids put together text by text:
the tokenizer drops white space and never joins words across it. If it also keeps letters, digits
and signs apart, words are divided there, since few different words remain without their
punctuation. Null and empty texts are the end token alone. Repeated rows are packed each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.spans import WHITE, Texts, Words, binaries, find_words, hash_spans, pieces, word_hashes
from rhythmlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Each worker remembers the ids of about so many different units.
KNOWN_UNITS = 1_000_000

#: Kinds of characters. The tokenizer never joins a letter or a digit to what comes before or behind it, but for
#: letters to letters and to an apostrophe before them ("it's"). Marks of other scripts may join anything.
LETTER, DIGIT, SIGN, QUOTE, OTHER = range(5)
_BYTES = np.arange(256)
_KINDS = np.array(
    [LETTER if c.isalpha() else DIGIT if c.isdigit() else QUOTE if c == "'" else SIGN if "!" <= c <= "~" else OTHER for c in map(chr, range(128))]
    + [OTHER] * 128,
    np.uint8,
)
_DIVIDED = np.zeros((5, 5), bool)
_DIVIDED[LETTER, [DIGIT, SIGN, QUOTE]] = True
_DIVIDED[DIGIT, [LETTER, DIGIT, SIGN, QUOTE]] = True
_DIVIDED[SIGN, [LETTER, DIGIT]] = True
_DIVIDED[QUOTE, DIGIT] = True
_DIVIDED = _DIVIDED.ravel()


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _spelling(path: str) -> dict[int, str] | None:
    """How the tokenizer's model spells each plain character, if it ignores case and reads letters, digits and signs apart."""
    tokenizer = _tokenizer(path)

    def spelled(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    if spelled("Ab12,!c") != ["ab", "1", "2", ",!", "c"]:
        return None
    return {ord(c): spelled(c)[0] for c in map(chr, [*range(33, 127), *range(0xC0, 0x100)]) if c not in "\xd7\xf7"}


class Units(NamedTuple):
    """Byte positions, hashes and text bounds of the stretches that are encoded on their own; plain ones are one run of one kind."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    plain: np.ndarray


def find_units(path: str, texts: Texts) -> Units:
    """Words, divided between letters, digits and signs where the tokenizer divides them too.

    Words with a character of another script stay whole around it, and so do those that may hold a special token.
    """
    data = texts.data
    words = find_words(texts, WHITE)
    if _spelling(path) is None or not len(words.starts):
        return Units(*words, hash_spans(data, words.starts, words.ends), np.zeros(len(words.starts), bool))
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF: letters, but for two signs
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = LETTER
    opening = np.isin(_BYTES, [t.content.encode()[0] for t in _tokenizer(path).get_added_tokens_decoder().values()])
    whole = np.unique(np.searchsorted(words.starts, np.flatnonzero(opening[data]), "right") - 1)
    sizes = words.ends[whole] - words.starts[whole]
    kinds[np.repeat(words.starts[whole] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = OTHER
    cuts = np.flatnonzero(_DIVIDED[kinds[:-1] * np.uint8(5) + kinds[1:]]) + 1
    starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (words.starts, words.ends))
    hashes = word_hashes(texts, Words(starts, ends, words.bounds))
    # Case counts in special tokens.
    exact = np.flatnonzero(kinds[starts] == OTHER)
    hashes[exact] = hash_spans(data, starts[exact], ends[exact])
    odd = np.flatnonzero(kinds >= QUOTE)
    plain = np.searchsorted(odd, starts) == np.searchsorted(odd, ends)
    return Units(starts, ends, np.searchsorted(starts, texts.offsets), hashes, plain)


class Known(NamedTuple):
    """The units that a worker has encoded, by ascending hash, and where in ``ids`` each one's begin and how many they are."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray


_NONE = Known(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.uint32))
_KNOWN: dict[str, Known] = {}


def _learn(path: str, data: np.ndarray, units: Units) -> Known:
    """What is known with these units, whose hashes differ."""
    known = _KNOWN.get(path, _NONE)
    if len(known.hashes) > KNOWN_UNITS:
        known = _NONE
    at = np.searchsorted(known.hashes, units.hashes)
    new = np.append(known.hashes, np.uint64(0))[at] != units.hashes
    new |= at == len(known.hashes)
    # Plain units come first, and all in the order of their hashes.
    ids, starts, sizes, order = [known.ids], [], [], []
    filled = len(known.ids)
    for plain, encoder in ((True, _encode_plain), (False, _encode_words)):
        chosen = np.flatnonzero(new & (units.plain == plain))
        made, bounds = encoder(path, [data[a:b].tobytes().decode() for a, b in zip(units.starts[chosen], units.ends[chosen])])
        ids.append(made)
        starts.append(bounds[:-1] + filled)
        sizes.append(np.diff(bounds))
        order.append(chosen)
        filled += len(made)
    chosen = np.concatenate(order)
    rank = np.argsort(units.hashes[chosen])
    chosen = chosen[rank]
    merged = [(known.hashes, units.hashes[chosen]), (known.starts, np.concatenate(starts)[rank]), (known.sizes, np.concatenate(sizes)[rank])]
    _KNOWN[path] = Known(*[np.insert(old, at[chosen], more) for old, more in merged], np.concatenate(ids))
    return _KNOWN[path]


def encode(path: str, texts: Texts, end: int = END_TOKEN) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each with ``end`` behind it, and the texts' bounds."""
    units = find_units(path, texts)
    coded = pa.array(units.hashes).dictionary_encode()
    which, different = coded.indices.to_numpy(), coded.dictionary.to_numpy()
    place = np.empty(len(different), np.int64)
    place[which] = np.arange(len(which))
    known = _learn(path, texts.data, Units(units.starts[place], units.ends[place], units.bounds, different, units.plain[place]))
    at = np.searchsorted(known.hashes, different)
    # The end tokens are one more unit after each text's own.
    order = np.insert(which, units.bounds[1:], len(different))
    sizes = np.append(known.sizes[at], 1)[order]
    total = np.concatenate([[0], np.cumsum(sizes)])
    ids = known.ids[np.repeat(np.append(known.starts[at], 0)[order] - total[:-1], sizes) + np.arange(total[-1])]
    bounds = total[np.concatenate([[0], units.bounds[1:] + np.arange(1, len(texts.offsets))])]
    ids[bounds[1:] - 1] = end
    return ids, bounds


def _encode_plain(path: str, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of units that the tokenizer wouldn't divide, straight from its model."""
    if not units:
        return np.empty(0, np.uint32), np.zeros(1, np.int64)
    tokenize = _tokenizer(path).model.tokenize
    found = [[token.id for token in tokenize(unit)] for unit in "\n".join(units).translate(_spelling(path)).split("\n")]
    return np.fromiter(chain.from_iterable(found), np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in found])])


def _encode_words(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word; a special token, which no word holds, divides them in one long text."""
    if not words:
        return np.empty(0, np.uint32), np.zeros(1, np.int64)
    tokenizer = _tokenizer(path)
    divider = next(iter(sorted(tokenizer.get_added_tokens_decoder().items())))
    number, mark = divider[0], divider[1].content
    odd = [i for i, w in enumerate(words) if mark in w]
    plain = ["" if mark in w else w for w in words] if odd else words
    parts = []
    for at in range(0, len(plain), 20_000):
        encoded = tokenizer.encode_batch_fast([mark.join(["", *plain[at : at + 20_000]])], add_special_tokens=False)
        parts.append(np.array(encoded[0].ids, np.uint32))
    ids = np.concatenate([*parts, np.empty(0, np.uint32)])
    dividers = np.flatnonzero(ids == number)
    bounds = np.append(dividers, len(ids)) - np.arange(len(dividers) + 1)
    ids = ids[ids != number]
    if odd:
        lists = np.split(ids, bounds[1:-1])
        for i in odd:
            lists[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
        ids, bounds = np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    return ids, bounds


def binary_lengths(n_tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of each document's pieces, longest first, and the documents' bounds in them."""
    whole = n_tokens // longest
    powers = longest >> np.arange(1, longest.bit_length())
    bits = (n_tokens[:, None] & powers) > 0
    counts = np.concatenate([whole[:, None], bits], axis=1).ravel()
    lengths = np.repeat(np.tile(np.concatenate([[longest], powers]), len(n_tokens)), counts)
    return lengths, np.concatenate([[0], np.cumsum(whole + bits.sum(1))])


def pack(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in its document's ``doc_tokens`` ids, and ``ids``.

    ``ids`` are little-endian unsigned 32-bit values; ``longest`` is a power of
    two. ``length`` is the bucket. ``sequence_id`` numbers the sequences and
    ``offset`` is the piece's place in its sequence.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            *[T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")],
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            ids, bounds = encode(tokenizer, texts)
            n_tokens = np.diff(bounds)
            lengths, of = binary_lengths(n_tokens, longest)
            doc = np.repeat(np.arange(len(n_tokens)), np.diff(of))
            begins = np.concatenate([[0], np.cumsum(lengths)])
            for low in range(0, len(lengths), 20_000):
                part = slice(low, low + 20_000)
                to = begins[low : low + 20_001]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(doc[part])),
                        pa.array(begins[:-1][part] - bounds[doc[part]]),
                        pa.array(lengths[part]),
                        pa.array(n_tokens[doc[part]]),
                        binaries(ids[to[0] : to[-1]], to - to[0]),
                    ],
                    schema.names,
                )

    packed = docs.select("doc_id", "text").mapInArrow(run, schema)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pack(docs, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as pieces of training sequences, with the tokenizer of TOKENIZER_DIR."""
    return packed_pieces(read_table(spark, tables, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
