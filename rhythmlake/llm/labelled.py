"""Bounded samples of labelled documents, and the logistic curve that turns scores into probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.llm.near_duplicates import BANDS, band_hashes
from rhythmlake.llm.spans import annotate, lists
from rhythmlake.session import run_dir

#: Of more different labels than this only the most frequent are learnt.
MOST_LABELS = 500


def in_fold(folds: int, fold: int, doc_id: Column | None = None) -> Column:
    """Whether the checksum of a document's id falls in one of ``folds`` equal parts; not so without an id."""
    doc_id = F.col("doc_id") if doc_id is None else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _chosen(labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``rows`` documents of each label, those whose ids have the smallest hashes."""
    labels = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(MOST_LABELS)
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    # Only about twice the rows wanted are sorted, however frequent a label is.
    near = labels.join(F.broadcast(sizes), "label").where(place * F.col("n") < 2 * rows + 100)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(place, "doc_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= rows).select("doc_id", "label")


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``number``, ``text`` and ``label`` of at most ``rows`` documents of each label, stored in the shared folder.

    ``labels`` has ``doc_id`` and ``label``. An id with several labels has the
    largest; of texts with one label that are nearly the same one is kept, and null
    texts are left out. Texts are whole and may be very long, so they never come to
    Spark's driver: what models learn from is counted or computed in tasks.
    """
    spark = docs.sparkSession
    # At most ``rows`` ids for each label: small enough to send everywhere.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(_chosen(labels, rows)), "doc_id")
    texts = texts.select("*", F.xxhash64("text").alias("content"), F.monotonically_increasing_id().alias("number"))
    fields = T.StructType([T.StructField("bands", T.ArrayType(T.LongType()))])
    banded = annotate(texts, lambda t: {"bands": lists(band_hashes(t).ravel(), BANDS * np.arange(len(t.offsets)))}, fields, keep=texts.columns)
    path = run_dir(spark, "labelled_sample")
    banded.select("row.*", "bands").write.parquet(path)
    stored = spark.read.schema(T.StructType([*texts.schema.fields, *fields.fields])).parquet(path)
    kept = _without_copies(stored.select("number", "doc_id", "content", "label", "bands").toArrow())
    return stored.join(F.broadcast(spark.createDataFrame(kept, "number long")), "number").select("number", "text", "label")


def _without_copies(sample: pa.Table) -> pa.Table:
    """Numbers of the documents that share no signature band with an earlier one of the same label."""
    sample = sample.sort_by([("doc_id", "ascending"), ("content", "ascending"), ("number", "ascending")])
    seen: set[tuple[object, int]] = set()
    kept = []
    for number, label, bands in zip(*(sample.column(c).to_pylist() for c in ("number", "label", "bands"))):
        keys = {(label, band) for band in bands}
        if keys.isdisjoint(seen):
            kept.append(number)
        seen |= keys
    return pa.table({"number": pa.array(kept, pa.int64())})


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: float, ridge: float = 1e-3) -> np.ndarray:
    """Weights and bias by Newton's method; class 1 counts as the share ``prior`` of all examples."""
    x = np.column_stack([features, np.ones(len(features))])
    share = labels.mean() if len(labels) else 0.5
    if not 0 < share < 1:
        return np.append(np.zeros(features.shape[1]), 5.0 * np.sign(share - 0.5))
    weight = np.where(labels == 1, prior / share, (1 - prior) / (1 - share))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - labels)) + ridge * w
        w -= np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w
