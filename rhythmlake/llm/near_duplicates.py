"""Groups near-duplicate documents by the word sequences they share.

Documents are linked when they share three quarters of their five-word shingles.
MinHash signatures in bands bring likely partners into common buckets. A pair's
signatures are compared batch by batch: it is dropped as soon as the posterior
probability that its similarity reaches the threshold is below the chosen miss
probability. The pairs that are left are checked on their full shingle sets.

Only one document of each shingle set takes part, and no list of all pairs is
made. Members are first compared with one common partner, which joins most of a
group of copies. After that only pairs of different groups are left to compare;
they meet in blocks of bounded size, and only the links found are written.

A text with fewer than five words, but not none, is one shingle. Null texts and
texts without words are linked with nothing. Rows without an id belong to the
groups of their texts but never name one, unless no member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.components import connected_components
from rhythmlake.llm.spans import WHITE, Texts, annotate, binaries, find_words, lists, mix, shingle_hashes, word_hashes
from rhythmlake.session import shared_dir
from rhythmlake.sources.tables import read_table

SHINGLE_WORDS = 5
#: Linked from this share of common shingles, in hundredths.
SIMILAR = 75
BANDS, BAND_ROWS = 32, 4
#: Signature values compared between two looks at the posterior.
BATCH = 16
#: A pair is dropped when it reaches the threshold with less than this probability.
MISS = 1e-6
#: Sets of a cluster that are compared in one task with as many others.
BLOCK_SETS = 1000

_RANDOM = np.random.default_rng(7)
_TIMES = _RANDOM.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def _shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and the texts' bounds in them."""
    words = find_words(texts, WHITE)
    shingles, bounds = shingle_hashes(word_hashes(texts, words), words.bounds, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(shingles, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(bounds)))


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The minimum of each permutation over each set that isn't empty; zeros for an empty one."""
    full = bounds[1:] > bounds[:-1]
    out = np.zeros((len(full), len(_TIMES)), np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    if full.any():
        for j, (times, plus) in enumerate(zip(_TIMES, _PLUS)):
            out[full, j] = np.minimum.reduceat(values * times + plus, bounds[:-1][full])
    return out


def _bands(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for j in range(BAND_ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, j])
    return bands.view(np.int64)


def band_hashes(texts: Texts) -> np.ndarray:
    """A row of bucket numbers for each text; near duplicates nearly always have one in common."""
    return _bands(_signatures(*_shingle_sets(texts)))


def _sketch(texts: Texts) -> dict[str, object]:
    shingles, bounds = _shingle_sets(texts)
    sizes = np.diff(bounds)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    content = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ sizes.astype(np.uint64)).view(np.int64)
    return {
        "n_shingles": sizes,
        "content": pa.array(content, mask=sizes == 0),
        "bands": lists(_bands(_signatures(shingles, bounds)).ravel(), BANDS * np.arange(len(sizes) + 1)),
    }


def _sets(texts: Texts) -> dict[str, object]:
    shingles, bounds = _shingle_sets(texts)
    signatures = _signatures(shingles, bounds)
    return {
        "signature": binaries(signatures.ravel(), signatures.shape[1] * np.arange(len(bounds))),
        "shingles": binaries(shingles, bounds),
    }


def least_matches(similar: float, miss: float, n: int) -> int:
    """The fewest of ``n`` equal signature values with which a pair may still reach ``similar``.

    The similarity's posterior after m matches is Beta(m + 1, n - m + 1); its upper
    tail is the chance of at most m successes in n + 1 trials.
    """
    below = 0.0
    for m in range(n + 1):
        below += comb(n + 1, m) * similar**m * (1 - similar) ** (n + 1 - m)
        if below >= miss:
            return m
    return n


#: Signature values looked at so far, and the matches among them that a pair needs to go on.
NEEDED = [(n, least_matches(SIMILAR / 100, MISS, n)) for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH)]


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that no batch of their signatures rules out."""
    for batch in batches:
        one, other = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, len(_TIMES)) for c in ("signature_a", "signature_b")
        )
        live, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for n, least in NEEDED:
            equal[live] += (one[live, n - BATCH : n] == other[live, n - BATCH : n]).sum(1)
            live = live[equal[live] >= least]
        yield batch.select(["a", "b"]).take(pa.array(live))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        pairs = zip(batch.column("shingles_a"), batch.column("shingles_b"))
        keep = [_similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair)) for pair in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of set ids that are linked."""

    def beside(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("content").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    schema = pairs.select("a", "b").schema
    likely = beside(pairs.select("a", "b").distinct(), "signature").mapInArrow(_likely, schema)
    return beside(likely, "shingles").mapInArrow(_linked, schema)


def _key(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after links ``a``, ``b`` between them."""
    roots = connected_components(links)
    merged = groups.join(roots, groups["group"] == roots["vertex"], "left")
    return merged.select("content", F.coalesce("root", "group").alias("group")).checkpoint()


def _similar(one: np.ndarray, other: np.ndarray) -> bool:
    both = np.concatenate([one, other])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR * (len(both) - common)


def _links_between(rows: pa.Table) -> pa.Table:
    """Links between the groups of two blocks of sets, or of one block, without those that follow from others."""
    group, block = rows.column("group").to_numpy(), rows.column("block").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
    signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, len(_TIMES))
    sizes = np.array([len(s) for s in sets])
    names, current = np.unique(group, return_inverse=True)
    two = block.min() < block.max()
    links = []
    for i in np.flatnonzero(block == block.min()):
        live = np.flatnonzero((block > block[i]) if two else (np.arange(len(block)) > i))
        live = live[(current[live] != current[i]) & (100 * np.minimum(sizes[live], sizes[i]) >= SIMILAR * np.maximum(sizes[live], sizes[i]))]
        equal = np.zeros(len(live), np.int64)
        for n, least in NEEDED:
            equal += (signatures[live, n - BATCH : n] == signatures[i, n - BATCH : n]).sum(1)
            live, equal = live[equal >= least], equal[equal >= least]
        for j in live:
            if current[i] != current[j] and _similar(sets[i], sets[j]):
                links.append((group[i], group[j]))
                current[current == current[j]] = current[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The group of each set id in ``members`` (``bucket``, ``content``, ``n``); groups have the id of their smallest set."""
    partners = members.groupBy("content").agg(F.sum("n").alias("partners"))
    groups = partners.select("content", F.col("content").alias("group")).checkpoint()
    # First each member is compared with one partner: of near copies, the text they were made from shares most buckets.
    ranked = members.select("bucket", "content").join(partners, "content").select("bucket", "content", F.struct("partners", "content").alias("rank"))
    hubs = ranked.groupBy("bucket").agg(F.max("rank").alias("hub"))
    pairs = ranked.join(hubs, "bucket").groupBy("content").agg(F.max("hub").alias("hub"))
    pairs = pairs.select(F.col("content").alias("a"), F.col("hub.content").alias("b")).where("a != b")
    groups = _merged(groups, _verified(pairs, sets))

    # What is left are buckets with several groups. Sets that such buckets connect form a cluster.
    open_members = members.select("bucket", "content").join(groups, "content")
    mixed = open_members.groupBy("bucket").agg(F.min("content").alias("first"), F.min("group").alias("low"), F.max("group").alias("high"))
    open_members = open_members.join(mixed.where("low != high").select("bucket", "first"), "bucket").select("content", "group", "first").distinct().checkpoint()
    clusters = connected_components(open_members.select(F.col("content").alias("a"), F.col("first").alias("b")))
    placed = open_members.select("content", "group").distinct().join(clusters, F.col("content") == F.col("vertex"), "left")
    placed = placed.select("content", "group", F.coalesce("root", "content").alias("cluster"))
    # Blocks of a cluster meet in pairs, so a task holds two blocks however large the cluster is; only links come out.
    blocks = placed.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    dealt = placed.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("cluster", "content", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = dealt.join(sets, "content").groupBy("cluster", "low", "high").applyInArrow(_links_between, "a long, b long")
    return _merged(groups, links)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``key`` (id and text hash), ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the document's group; the document
    that has it is kept.
    """
    shared_dir(docs.sparkSession)
    fields = T.StructType(
        [
            T.StructField("n_shingles", T.LongType()),
            T.StructField("content", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    source = docs.select("doc_id", "text", _key(docs).alias("key"))
    sketches = annotate(source, _sketch, fields, keep=["key"]).select("row.key", "n_shingles", "content", "bands").checkpoint()
    distinct = sketches.where("content is not null").groupBy("content").agg(F.min(F.struct("key", "bands")).alias("one"))
    in_buckets = distinct.select("content", F.explode("one.bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = in_buckets.join(shared, "bucket").checkpoint()

    partners = members.select("content").distinct().join(distinct.select("content", "one.key"), "content")
    texts = source.join(partners, "key").groupBy("key", "content").agg(F.any_value("text").alias("text"))
    binary = T.StructType([T.StructField(c, T.BinaryType()) for c in ("signature", "shingles")])
    sets = annotate(texts, _sets, binary, keep=["content"]).select("row.content", "signature", "shingles").checkpoint()

    groups = _groups(members, sets)
    labelled = sketches.select("key", "n_shingles", "content").join(groups, "content", "left").withColumn("group", F.coalesce("group", "content")).checkpoint()
    names = labelled.where("group is not null").groupBy("group").agg(F.min("key.id").alias("least"))
    found = labelled.join(names, "group", "left")
    component = F.when(F.col("group").isNull(), F.col("key.id")).otherwise(F.col("least"))
    return found.select(
        "key", F.col("key.id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("key.id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables, "documents")).drop("key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group; of rows that repeat an id and its text one stays."""
    kept = near_duplicate_groups(docs).where("kept").select("key").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), _key(docs).alias("key")).join(kept, "key")
    return rows.groupBy("key").agg(F.min("row").alias("row")).select("row.*")
