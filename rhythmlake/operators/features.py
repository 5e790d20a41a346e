"""Per-patient window features over event time.

Batch frames are aggregated in two steps: rows are first reduced to panes (the
largest bucket that tiles both window size and slide, 5 s by default), and
only the pane rows are expanded into the windows that contain them. Each input
row is aggregated once instead of once per overlapping window, and the big
shuffle is keyed by (patient, pane), so a patient holding a large share of the
data still spreads over many tasks. Streaming frames use Spark's ``window``
grouping, whose state store and watermark handle late rows per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhythmlake.config import DEFAULT_WINDOW, WindowSpec
from rhythmlake.functions.scalar import heart_rate, variability_proxy


def _is_beat() -> Column:
    return F.col("annotation") != F.lit("")


def _flagged_symbol() -> Column:
    return F.when(F.col("is_arrhythmia"), F.col("annotation"))


def _direct_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sample_count"),
        F.avg("channel_0").alias("mean_channel_0"),
        F.stddev_samp("channel_0").alias("std_channel_0"),
        F.min("channel_0").alias("min_channel_0"),
        F.max("channel_0").alias("max_channel_0"),
        F.count_if(_is_beat()).alias("beat_count"),
        F.count_if(F.col("is_arrhythmia")).alias("arrhythmia_count"),
        F.collect_set(_flagged_symbol()).alias("_types"),
    ]


def finished_features(df: DataFrame, spec: WindowSpec) -> DataFrame:
    """The 13 feature columns from a window's aggregates and the set of its flagged symbols, ``_types``."""
    return df.select(
        "patient_id",
        "sample_count",
        "mean_channel_0",
        "std_channel_0",
        "min_channel_0",
        "max_channel_0",
        "beat_count",
        "arrhythmia_count",
        F.array_join(F.array_sort(F.col("_types")), ",").alias("arrhythmia_types"),
        "window_start",
        "window_end",
        heart_rate(F.col("beat_count"), spec.size_s).alias("heart_rate_bpm"),
        variability_proxy(F.col("std_channel_0")).alias("rr_std_ms"),
    )


def _event_micros(df: DataFrame) -> Column:
    return F.unix_micros(F.col("event_time"))


def _floor_to(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def streaming_window_features(samples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Window features with Spark's ``window`` grouping (works on streaming frames)."""
    w = F.window("event_time", spec.duration, spec.slide)
    agg = samples.groupBy("patient_id", w.alias("w")).agg(*_direct_aggs())
    agg = agg.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
    return finished_features(agg, spec)


def _tumbling(samples: DataFrame, spec: WindowSpec) -> DataFrame:
    start_us = _floor_to(_event_micros(samples), spec.size_us)
    agg = samples.groupBy("patient_id", start_us.alias("_ws")).agg(*_direct_aggs())
    agg = agg.withColumn("window_start", F.timestamp_micros(F.col("_ws"))).withColumn(
        "window_end", F.timestamp_micros(F.col("_ws") + F.lit(spec.size_us))
    )
    return finished_features(agg, spec)


def _merge_moments(acc: Column, x: Column) -> Column:
    """Chan-Golub-LeVeque merge of (n, mean, m2) partial moments."""
    n = acc["n"] + x["n"]
    delta = x["mean"] - acc["mean"]
    merged = F.struct(
        n.alias("n"),
        (acc["mean"] + delta * x["n"] / n).alias("mean"),
        (acc["m2"] + x["m2"] + delta * delta * acc["n"] * x["n"] / n).alias("m2"),
    )
    return F.when(x["n"] == 0, acc).when(acc["n"] == 0, x.dropFields("types")).otherwise(merged)


def window_starts(pane: Column, spec: WindowSpec) -> Column:
    """Starts of the windows that contain the pane beginning at ``pane``, all in microseconds.

    Window starts are multiples of the slide; a pane [p, p + pane) lies in
    [s, s + size) for every such s in [p + pane - size, p].
    """
    first_end = pane + F.lit(spec.pane_us - spec.size_us)
    lo = first_end + F.pmod(-first_end, F.lit(spec.slide_us))
    hi = _floor_to(pane, spec.slide_us)
    return F.when(lo <= hi, F.sequence(lo, hi, F.lit(spec.slide_us))).otherwise(F.array().cast("array<bigint>"))


def _sliding(samples: DataFrame, spec: WindowSpec) -> DataFrame:
    pane_us = spec.pane_us
    pane = _floor_to(_event_micros(samples), pane_us)
    panes = samples.groupBy("patient_id", pane.alias("_p")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("channel_0").alias("n"),
        F.avg("channel_0").alias("mean"),
        (F.var_pop("channel_0") * F.count("channel_0")).alias("m2"),
        F.min("channel_0").alias("mn"),
        F.max("channel_0").alias("mx"),
        F.count_if(_is_beat()).alias("beats"),
        F.count_if(F.col("is_arrhythmia")).alias("flagged"),
        F.collect_set(_flagged_symbol()).alias("types"),
    )
    expanded = panes.select("*", F.explode(window_starts(F.col("_p"), spec)).alias("_ws"))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    windows = expanded.groupBy("patient_id", "_ws").agg(
        F.sum("rows").alias("sample_count"),
        F.min("mn").alias("min_channel_0"),
        F.max("mx").alias("max_channel_0"),
        F.sum("beats").alias("beat_count"),
        F.sum("flagged").alias("arrhythmia_count"),
        F.collect_list(
            F.struct("n", "mean", F.coalesce(F.col("m2"), F.lit(0.0)).alias("m2"), "types")
        ).alias("_panes"),
    )
    moments = F.aggregate(F.col("_panes"), zero, _merge_moments)
    windows = windows.select(
        "*",
        moments.alias("_m"),
        F.array_distinct(F.flatten(F.transform(F.col("_panes"), lambda x: x["types"]))).alias("_types"),
    )
    out = windows.select(
        "patient_id",
        "sample_count",
        F.when(F.col("_m.n") >= 1, F.col("_m.mean")).alias("mean_channel_0"),
        F.when(F.col("_m.n") >= 2, F.sqrt(F.col("_m.m2") / (F.col("_m.n") - 1))).alias("std_channel_0"),
        "min_channel_0",
        "max_channel_0",
        "beat_count",
        "arrhythmia_count",
        "_types",
        F.timestamp_micros(F.col("_ws")).alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(spec.size_us)).alias("window_end"),
    )
    return finished_features(out, spec)


def window_features(samples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Aggregate samples per patient and event-time window.

    Input columns: ``patient_id``, ``event_time`` (timestamp), ``channel_0``,
    ``annotation``, ``is_arrhythmia``. One output row per patient (null is its
    own group) and window holding at least one row, with the 13 feature
    columns. ``rr_std_ms`` is amplitude spread x 100, not a beat-interval
    statistic. Streaming frames are routed to Spark's ``window`` grouping.
    """
    if samples.isStreaming:
        return streaming_window_features(samples, spec)
    if spec.slide_s == spec.size_s:
        return _tumbling(samples, spec)
    return _sliding(samples, spec)


def tumbling_window_features(samples: DataFrame, size_s: int = 30) -> DataFrame:
    """Non-overlapping windows of ``size_s`` seconds; the rate scales to that length."""
    return window_features(samples, WindowSpec(size_s, size_s))




#: Larger sketches are more exact: with this size, ranks are within 1 % of the rows nearly always.
SKETCH_SIZE = 400


def amplitude_quantiles(samples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Median and 95th percentile of ``channel_0`` for each patient and window, estimated.

    Each pane's amplitudes are summed up in one sketch, and a window merges the
    sketches of its panes. Null and NaN amplitudes don't count.
    """
    known = samples.where(F.col("channel_0").isNotNull() & ~F.isnan("channel_0"))
    pane = _floor_to(_event_micros(known), spec.pane_us).alias("_p")
    panes = known.groupBy("patient_id", pane).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("channel_0", SKETCH_SIZE).alias("sketch")
    )
    expanded = panes.select("patient_id", "n", "sketch", F.explode(window_starts(F.col("_p"), spec)).alias("_ws"))
    windows = expanded.groupBy("patient_id", "_ws").agg(
        F.sum("n").alias("amplitudes"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    return windows.select(
        "patient_id",
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(spec.size_us)).alias("window_end"),
        "amplitudes",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_channel_0"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95_channel_0"),
    )
