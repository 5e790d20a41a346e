"""Decoded recordings: annotated samples, replay as messages, and the
exploration datasets (profiles, slices, symbol counts, sliding heart rate)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhythmlake.functions import symbols
from rhythmlake.functions.scalar import (
    arrhythmia_flag,
    clean_amplitude,
    device_id,
    iso_utc,
    long_label,
    marker_class,
    sample_micros,
    short_label,
)
from rhythmlake.sources.messages import encode_messages

#: One recording's rows are joined with its header under so many keys.
HEADER_COPIES = 64
HR_WINDOW_S = 30
HR_STEP_S = 5


def last_annotation(annotations: DataFrame, keys: Sequence[str] = ("patient_id", "sample_index")) -> DataFrame:
    """One symbol per position: the mark with the largest ordinal (the correction) wins."""
    return annotations.groupBy(*keys).agg(F.max_by("symbol", "ordinal").alias("annotation"))


def with_rate(rows: DataFrame, records: DataFrame, keys: Sequence[str] = ("patient_id",)) -> DataFrame:
    """Rows of recordings that have a header, with its ``sampling_rate``.

    A recording may hold a large part of all rows. They are split by sample
    number and the small header rows repeated, so that no task gets them all.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(HEADER_COPIES - 1))).alias("_copy")
    rates = records.select(*keys, "sampling_rate", copies)
    split = F.coalesce(F.pmod(F.col("sample_index"), F.lit(HEADER_COPIES)).cast("int"), F.lit(0))
    return rows.withColumn("_copy", split).join(rates, [*keys, "_copy"]).drop("_copy")


def annotated_samples(
    signals: DataFrame,
    annotations: DataFrame,
    records: DataFrame,
    keys: Sequence[str] = ("patient_id",),
) -> DataFrame:
    """Every signals row of a recording with a header, with its symbol, labels, flag and rate.

    Amplitudes are cleaned (NaN to 0.0, infinities to the largest double).
    Marks are joined on (record, sample_index), so a long recording is spread
    over many tasks.
    """
    keys = list(keys)
    marks = last_annotation(annotations, [*keys, "sample_index"])
    joined = with_rate(signals, records, keys).join(marks, [*keys, "sample_index"], "left")
    ann = F.coalesce(F.col("annotation"), F.lit(""))
    return joined.select(
        *keys,
        "sample_index",
        clean_amplitude(F.col("channel_0")).alias("channel_0"),
        clean_amplitude(F.col("channel_1")).alias("channel_1"),
        F.col("sampling_rate").cast("int").alias("sampling_rate"),
        ann.alias("annotation"),
        long_label(ann).alias("annotation_label"),
        arrhythmia_flag(ann).alias("is_arrhythmia"),
    )


def with_event_time(samples: DataFrame, base_time: Column) -> DataFrame:
    """Time each sample from ``base_time``: base + round(index * 1e6 / rate) microseconds."""
    us = sample_micros(F.unix_micros(base_time), F.col("sample_index"), F.col("sampling_rate"))
    return samples.withColumn("event_time", F.timestamp_micros(us))


def select_records(df: DataFrame, names: Sequence[str] | None, cap: int | None) -> DataFrame:
    """Keep the chosen records (all when ``names`` is None) and, with a cap n, sample_index < n."""
    if names is not None:
        df = df.where(F.col("patient_id").isin(*names))
    if cap:
        df = df.where(F.col("sample_index") < F.lit(cap))
    return df


def record_messages(samples: DataFrame, base_time: Column) -> DataFrame:
    """Keyed JSON messages, one per annotated sample, with the ten fields also as columns.

    Timestamps always carry six fraction digits and '+00:00' (session zone UTC).
    """
    timed = with_event_time(samples, base_time)
    fields = timed.select(
        "patient_id",
        device_id(F.col("patient_id")).alias("device_id"),
        iso_utc(F.col("event_time")).alias("timestamp"),
        "sample_index",
        "channel_0",
        "channel_1",
        "sampling_rate",
        "annotation",
        "annotation_label",
        "is_arrhythmia",
    )
    return encode_messages(fields)


def in_patient_order(msgs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition by (patient_id, sample_index) and sort within partitions.

    Each patient's rows come out in sample order across consecutive partitions;
    a long recording is split over several tasks instead of landing on one.
    Only the fields are moved; ``key`` and ``value`` repeat them and are encoded where the rows arrive.
    """
    cols, fields = ["patient_id", "sample_index"], msgs.drop("key", "value")
    ranged = fields.repartitionByRange(partitions, *cols) if partitions else fields.repartitionByRange(*cols)
    return encode_messages(ranged.sortWithinPartitions(*cols))


def sample_counts(rows: DataFrame) -> DataFrame:
    """Rows per recording plus a total row (patient_id null); repeats counted."""
    return rows.rollup("patient_id").agg(F.count(F.lit(1)).alias("samples"))


def record_profile(records: DataFrame, annotations: DataFrame) -> DataFrame:
    """Lead names and count, rate, claimed length, minutes and annotation count per record."""
    counts = annotations.groupBy("patient_id").agg(F.count(F.lit(1)).alias("annotation_count"))
    return records.join(counts, "patient_id", "left").select(
        "patient_id",
        F.size("channel_names").cast("int").alias("channels"),
        "channel_names",
        "sampling_rate",
        "n_samples",
        (F.col("n_samples") / F.col("sampling_rate") / F.lit(60.0)).alias("minutes"),
        F.coalesce(F.col("annotation_count"), F.lit(0)).cast("bigint").alias("annotation_count"),
    )


def _one_record(records: DataFrame, record: Column) -> DataFrame:
    """The records row of one recording (at most one row: patient_id is unique)."""
    return records.where(F.col("patient_id") == record).select("patient_id", "sampling_rate")


def signal_slice(
    signals: DataFrame, records: DataFrame, record: Column, start_s: int = 0, end_s: int = 10, lead: int = 0
) -> DataFrame:
    """One lead of one recording over [start, end) seconds; t in seconds from the start."""
    fs = F.col("sampling_rate")
    rec = _one_record(records, record)
    rows = signals.join(F.broadcast(rec), "patient_id", "inner")
    lo = F.lit(start_s) * fs
    hi = F.lit(end_s) * fs
    kept = rows.where((F.col("sample_index") >= lo) & (F.col("sample_index") < hi))
    return kept.select(
        "sample_index",
        ((F.col("sample_index") - lo) / fs).cast("double").alias("t"),
        F.col(f"channel_{lead}").alias("mv"),
    )


def annotation_slice(
    annotations: DataFrame, records: DataFrame, record: Column, start_s: int = 0, end_s: int = 10
) -> DataFrame:
    """Marks of one recording in [start, end) seconds, offset from the start, with a marker class."""
    fs = F.col("sampling_rate")
    rec = _one_record(records, record)
    rows = annotations.join(F.broadcast(rec), "patient_id", "inner")
    lo = F.lit(start_s) * fs
    kept = rows.where((F.col("sample_index") >= lo) & (F.col("sample_index") < F.lit(end_s) * fs))
    return kept.select(
        "ordinal",
        (F.col("sample_index") - lo).cast("bigint").alias("offset"),
        "symbol",
        marker_class(F.col("symbol")).alias("marker_class"),
    )


def annotation_distribution(annotations: DataFrame) -> DataFrame:
    """Count of each symbol over all recordings, with its short label."""
    counts = annotations.groupBy(F.col("symbol").alias("annotation")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("annotation", "count", short_label(F.col("annotation")).alias("label"))


def top_annotations(distribution: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most frequent symbols, ties by symbol; rank from 1."""
    order = [F.col("count").desc(), F.col("annotation").asc()]
    cut = distribution.orderBy(*order).limit(n)
    return cut.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "annotation", "count", "label")


def heart_rate_series(
    annotations: DataFrame,
    records: DataFrame,
    beat_symbols: Sequence[str] = symbols.EXPLORATION_BEAT_SYMBOLS,
    window_s: int = HR_WINDOW_S,
    step_s: int = HR_STEP_S,
) -> DataFrame:
    """Sliding beat count and rate per recording, zero-beat windows included.

    Window starts are 0, step, 2*step, ... seconds while start < floor(n/fs) - window.
    Each beat is expanded to the few window starts that contain it and counted
    with an equi-join to the grid: a range join without comparing all pairs.
    """
    fs = F.col("sampling_rate")
    span_s = F.floor(F.col("n_samples") / fs)
    last = span_s - F.lit(window_s) - F.lit(1)
    grid_starts = F.when(last >= 0, F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"), F.lit(step_s).cast("bigint")))
    grid = records.select(
        "patient_id", F.explode(F.coalesce(grid_starts, F.array().cast("array<bigint>"))).alias("time_s")
    )
    beats = with_rate(annotations.where(F.col("symbol").isin(*beat_symbols)), records)
    # Candidate starts: multiples of step at or below the beat's second, back by one window.
    s = F.col("sample_index")
    top = F.floor(s / (fs * F.lit(step_s))) * F.lit(step_s)
    per_window = window_s // step_s + 1
    cands = beats.select(
        "patient_id",
        "sample_index",
        "sampling_rate",
        F.explode(F.sequence(top - F.lit((per_window - 1) * step_s), top, F.lit(step_s).cast("bigint"))).alias("time_s"),
    )
    inside = (F.col("time_s") * fs <= s) & (s < (F.col("time_s") + F.lit(window_s)) * fs) & (F.col("time_s") >= 0)
    counts = cands.where(inside).groupBy("patient_id", "time_s").agg(F.count(F.lit(1)).alias("beats"))
    out = grid.join(counts, ["patient_id", "time_s"], "left")
    b = F.coalesce(F.col("beats"), F.lit(0)).cast("bigint")
    return out.select(
        "patient_id",
        F.col("time_s").cast("int").alias("time_s"),
        b.alias("beats"),
        (b * F.lit(60.0) / F.lit(float(window_s))).alias("heart_rate_bpm"),
    )


def heart_rate_summary(series: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of each recording's series, to one decimal (ties to even)."""
    return series.groupBy("patient_id").agg(
        F.bround(F.avg("heart_rate_bpm"), 1).alias("mean_bpm"),
        F.bround(F.min("heart_rate_bpm"), 1).alias("min_bpm"),
        F.bround(F.max("heart_rate_bpm"), 1).alias("max_bpm"),
    )
