"""Heartbeats: found in signals, and what their order tells, over recordings of any length.

Recordings are worked on in chunks of time, so one long recording spreads over many
tasks. What crosses a chunk's edge is settled afterwards from a few rows a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhythmlake.config import DEFAULT_WINDOW, WindowSpec
from rhythmlake.functions import symbols
from rhythmlake.operators.features import window_starts
from rhythmlake.operators.ordered import with_previous
from rhythmlake.operators.recordings import with_rate

#: Signals are searched in chunks of so many seconds, with a margin on each side that only serves as context.
CHUNK_S, MARGIN_S = 60, 8
#: Seconds of the baseline that is taken off, of a QRS complex, and between two beats at least.
BASELINE_S, COMPLEX_S, REFRACTORY_S = 0.6, 0.1, 0.25
#: A beat's slope energy exceeds this part of what is usual around it: the median of the largest energies of nearby blocks.
ENERGY_SHARE, BLOCK_S, BLOCKS = 0.2, 2, 5
#: Seconds around an R peak that hold the beat with its baseline, and those that hold its complex alone.
BEAT_SPAN_S, COMPLEX_SPAN_S = (-0.3, 0.3), (-0.05, 0.12)
#: A ventricular beat's complex has more than so many times the area that is usual in its recording.
VENTRICULAR_AREA = 1.7
#: Marks are put in order in chunks of so many samples.
CHUNK_SAMPLES = 200_000


def _moving_mean(x: np.ndarray, width: int) -> np.ndarray:
    """Mean over ``width`` samples around each one; fewer at the ends."""
    width = max(1, width) | 1
    sums = np.concatenate([[0.0], np.cumsum(x)])
    at = np.arange(len(x))
    low, high = np.maximum(at - width // 2, 0), np.minimum(at + width // 2 + 1, len(x))
    return (sums[high] - sums[low]) / (high - low)


def _on_grid(index: np.ndarray, amplitude: np.ndarray, size: int) -> np.ndarray:
    """One amplitude for each position: the largest finite one stored there, else a value between its neighbours."""
    known = np.isfinite(amplitude)
    out = np.full(size, -np.inf)
    np.maximum.at(out, index[known], amplitude[known])
    stored = np.flatnonzero(out > -np.inf)
    return np.interp(np.arange(size), stored, out[stored]) if len(stored) else np.zeros(size)


def find_beats(index: np.ndarray, leads: list[np.ndarray], rate: float) -> np.ndarray:
    """Positions of the R peaks in a stretch of signal, from stored positions and amplitudes in any order.

    Slopes are squared and summed over a complex's width; a beat stands out
    against the energy that is usual around it. Its R peak is where the signal is
    furthest from the baseline.
    """
    first = int(index.min())
    size = int(index.max()) - first + 1
    energy, height = np.zeros(size), np.zeros(size)
    for amplitude in leads:
        x = _on_grid(index - first, amplitude, size)
        x = _moving_mean(x - _moving_mean(x, int(BASELINE_S * rate)), int(0.01 * rate))
        slope = np.gradient(x) if size > 1 else np.zeros(size)
        energy += _moving_mean(slope**2, int(COMPLEX_S * rate))
        height += np.abs(x)
    # Blocks start at multiples of their length in the recording, so neighbouring chunks agree on them.
    block = (np.arange(size) + first) // int(BLOCK_S * rate)
    block -= block[0]
    largest = np.zeros(block[-1] + 1)
    np.maximum.at(largest, block, energy)
    around = np.pad(largest, BLOCKS // 2, mode="edge")
    usual = np.median(np.lib.stride_tricks.sliding_window_view(around, BLOCKS), axis=1)
    above = np.concatenate([[False], (energy > ENERGY_SHARE * usual[block]) & (energy > 0), [False]])
    edges = np.flatnonzero(above[1:] != above[:-1]).reshape(-1, 2)
    peaks: list[int] = []
    for low, high in edges:
        peak = low + int(np.argmax(height[low:high]))
        if peaks and peak - peaks[-1] < REFRACTORY_S * rate:
            if energy[peak] > energy[peaks[-1]]:
                peaks[-1] = peak
        else:
            peaks.append(peak)
    return np.array(peaks, np.int64) + first


def _beats_of_chunk(key: tuple, rows: pa.Table) -> pa.Table:
    chunk, rate = key[1].as_py(), rows.column("sampling_rate")[0].as_py()
    leads = [rows.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("channel_0", "channel_1")]
    peaks = find_beats(rows.column("sample_index").to_numpy(), leads, rate)
    own = peaks[(peaks >= chunk * CHUNK_S * rate) & (peaks < (chunk + 1) * CHUNK_S * rate)]
    patient = pa.array([key[0].as_py()] * len(own), pa.string())
    return pa.table([patient, pa.array(own), pa.array(own / rate)], ["patient_id", "sample_index", "time_s"])


def detect_beats(signals: DataFrame, records: DataFrame) -> DataFrame:
    """The R peak of each heartbeat in recordings that have a header, from their signals alone.

    Each chunk of a recording is searched in a task, with a margin of its
    neighbours; a beat counts in the chunk that holds its peak. Null, NaN and
    infinite amplitudes are bridged, and repeated positions count once.
    """
    rows = with_rate(signals.select("patient_id", "sample_index", "channel_0", "channel_1"), records.where("sampling_rate > 0"))
    second = F.col("sample_index") / F.col("sampling_rate")
    chunk = lambda shift: F.floor((second + shift) / CHUNK_S)
    chunks = F.explode(F.array_distinct(F.array(chunk(-MARGIN_S), chunk(0), chunk(MARGIN_S))))
    return rows.withColumn("chunk", chunks).groupBy("patient_id", "chunk").applyInArrow(_beats_of_chunk, "patient_id string, sample_index bigint, time_s double")


def annotated_beats(annotations: DataFrame, records: DataFrame) -> DataFrame:
    """The marked beats of recordings with a header, with their ``origin``: ventricular, atrial or other.

    Of several marks at one position the last one counts; marks that are no beats are left out.
    """
    marks = annotations.groupBy("patient_id", "sample_index").agg(F.max_by("symbol", "ordinal").alias("symbol"))
    beats = marks.where(F.col("symbol").isin(*symbols.BEAT_SYMBOLS))
    origin = F.when(F.col("symbol").isin(*symbols.VENTRICULAR_SYMBOLS), "ventricular").when(F.col("symbol").isin(*symbols.ATRIAL_SYMBOLS), "atrial")
    return with_rate(beats, records).select("patient_id", "sample_index", "sampling_rate", F.coalesce(origin, F.lit("other")).alias("origin"))


def _complex_area(lead: str) -> Column:
    """Mean distance of a beat's complex from its baseline in one lead; 0 without amplitudes.

    The baseline is the median around the beat. Amplitudes are added in order of
    position, so their order in storage doesn't matter.
    """
    within = F.filter("samples", lambda x: x[lead].isNotNull())
    total = F.aggregate(within, F.lit(0.0), lambda t, x: t + F.abs(x[lead] - F.col(f"baseline_{lead}")))
    return F.when(F.size(within) > 0, total / F.size(within)).otherwise(0.0)


def ventricular_beats(beats: DataFrame, signals: DataFrame) -> DataFrame:
    """Whether each beat looks ventricular in the signal, for beats at whose position a sample is stored.

    A beat that starts in the ventricles spreads slowly, so its complex is wide and
    large. Its area over both leads is compared with the recording's own lower quartile,
    so recordings with few leads, small amplitudes or many ectopic beats are judged alike;
    where over three quarters of the beats are ventricular, they are taken for the usual
    ones. ``beats`` gives ``patient_id``, ``sample_index`` and ``sampling_rate``; symbols play no
    part. Null, NaN and infinite amplitudes are left out, and repeated positions count once.
    """
    low, high = (F.floor(F.greatest("sampling_rate", F.lit(0)) * s).cast("long") for s in BEAT_SPAN_S)
    places = beats.select(
        "patient_id", F.col("sample_index").alias("peak"), "sampling_rate", F.explode(F.sequence(low, high)).alias("offset")
    ).withColumn("sample_index", F.col("peak") + F.col("offset"))
    finite = lambda c: F.max(F.when(F.abs(F.col(c)) < float("inf"), F.col(c))).alias(c)
    stored = signals.groupBy("patient_id", "sample_index").agg(finite("channel_0"), finite("channel_1"))
    in_complex = F.col("offset").between(*[F.col("sampling_rate") * s for s in COMPLEX_SPAN_S])
    found = places.join(stored, ["patient_id", "sample_index"]).groupBy("patient_id", "peak").agg(
        F.sort_array(F.collect_list(F.when(in_complex, F.struct("offset", "channel_0", "channel_1")))).alias("samples"),
        F.median("channel_0").alias("baseline_channel_0"),
        F.median("channel_1").alias("baseline_channel_1"),
        F.bool_or(F.col("offset") == 0).alias("stored"),
    )
    area = _complex_area("channel_0") + _complex_area("channel_1")
    # Rounded, so that a quartile holds a bounded number of different areas however long the recording is.
    areas = found.where("stored").select("patient_id", F.col("peak").alias("sample_index"), F.round(area, 3).alias("area"))
    usual = areas.groupBy("patient_id").agg(F.percentile("area", F.lit(0.25)).alias("usual"))
    looks = F.col("area") > VENTRICULAR_AREA * F.col("usual")
    return areas.join(usual, "patient_id").select("patient_id", "sample_index", looks.alias("is_ventricular"))


def beat_runs(beats: DataFrame) -> DataFrame:
    """Longest sequences of successive beats of one origin: first and last position and number of beats.

    Runs are made within chunks first. Only a chunk's first and last run can go on
    in a neighbour, so only these are put in order over the whole recording.
    """
    chunk = F.floor(F.col("sample_index") / CHUNK_SAMPLES).alias("chunk")
    order = Window.partitionBy("patient_id", "chunk").orderBy("sample_index")
    rows = beats.select("*", chunk)
    changed = F.coalesce((F.lag("origin").over(order) != F.col("origin")).cast("int"), F.lit(0))
    runs = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    runs = runs.groupBy("patient_id", "chunk", "run").agg(
        F.first("origin").alias("origin"),
        F.min("sample_index").alias("start_index"),
        F.max("sample_index").alias("end_index"),
        F.count("*").alias("beats"),
        F.first("sampling_rate").alias("sampling_rate"),
    )
    last = F.max("run").over(Window.partitionBy("patient_id", "chunk"))
    runs = runs.withColumn("inner", (F.col("run") > 0) & (F.col("run") < last))
    edge = Window.partitionBy("patient_id").orderBy("start_index")
    goes_on = (F.col("run") == 0) & (F.lag("origin").over(edge) == F.col("origin"))
    edges = runs.where(~F.col("inner")).withColumn("begins", F.coalesce((~goes_on).cast("int"), F.lit(1))).withColumn("whole", F.sum("begins").over(edge))
    merged = edges.groupBy("patient_id", "whole").agg(
        F.first("origin").alias("origin"),
        F.min("start_index").alias("start_index"),
        F.max("end_index").alias("end_index"),
        F.sum("beats").alias("beats"),
        F.first("sampling_rate").alias("sampling_rate"),
    )
    return merged.drop("whole").unionByName(runs.where("inner").drop("chunk", "run", "inner"))


def ectopic_runs(runs: DataFrame) -> DataFrame:
    """The runs of ventricular and atrial beats with their rate; a single beat has none."""
    seconds = (F.col("end_index") - F.col("start_index")) / F.col("sampling_rate")
    rate = F.when(F.col("beats") > 1, (F.col("beats") - 1) * 60.0 / seconds)
    return runs.where("origin != 'other'").select("patient_id", "origin", "start_index", "end_index", "beats", rate.alias("rate_bpm"))


def _moments(intervals: Column) -> tuple[Column, Column]:
    """Mean and sample deviation of whole microseconds, in milliseconds. Sums are exact, so order and size don't matter."""
    exact = lambda x: x.cast("decimal(38,0)")
    add = lambda values, f: F.aggregate(values, exact(F.lit(0)), lambda total, x: exact(total + exact(f(x))))
    n, total, squares = F.size(intervals), add(intervals, lambda x: x), add(intervals, lambda x: x * x)
    spread = exact(exact(n) * squares) - exact(total * total)
    return total.cast("double") / n / 1000, F.sqrt(spread.cast("double") / (n.cast("double") * (n - 1))) / 1000


def rr_variability(samples: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Beat-to-beat variability in each patient window with three beats or more.

    ``samples`` has ``patient_id``, ``event_time`` and ``annotation``. The different
    times of beats are collected in panes, and a window puts those of its panes
    together: some hundred numbers at most, however large the stream.
    """
    time = F.unix_micros("event_time")
    pane = (time - F.pmod(time, F.lit(spec.pane_us))).alias("pane")
    beats = samples.where(F.col("annotation").isin(*symbols.BEAT_SYMBOLS)).select("patient_id", time.alias("time"), pane)
    panes = beats.groupBy("patient_id", "pane").agg(F.collect_set("time").alias("times"))
    windows = panes.select("patient_id", "times", F.explode(window_starts(F.col("pane"), spec)).alias("start")).groupBy("patient_id", "start").agg(F.sort_array(F.flatten(F.collect_list("times"))).alias("times"))
    gaps = lambda values: F.transform(F.slice(values, 2, F.size(values) - 1), lambda x, i: x - F.get(values, i))
    found = windows.where(F.size("times") >= 3).withColumn("intervals", gaps(F.col("times")))
    mean, deviation = _moments(F.col("intervals"))
    changes = F.aggregate(gaps(F.col("intervals")), F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = found.select(
        "patient_id",
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + spec.size_us).alias("window_end"),
        F.size("times").cast("long").alias("beats"),
        mean.alias("mean_rr_ms"),
        F.round(deviation, 2).alias("sdnn_ms"),
        (F.sqrt(changes / (F.size("intervals") - 1)) / 1000).alias("rmssd_ms"),
    )
    severity = F.when(F.col("sdnn_ms") > 100, "High").when(F.col("sdnn_ms") > 50, "Medium").otherwise("Low")
    return found.withColumn("severity", severity)


def holter_report(beats: DataFrame, runs: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each recording: beats, ectopic burden, longest run and pause, rate and variability.

    Intervals run from one beat to the next; the deviation is taken over those
    between two beats that are neither ventricular nor atrial.
    """
    ordered = with_previous(beats, "patient_id", "sample_index", ["origin"])
    length = F.col("sample_index") - F.col("previous.sample_index")
    regular = (F.col("origin") == "other") & (F.col("previous.origin") == "other")
    pause = F.max(F.when(length.isNotNull(), F.struct(length.alias("length"), (-F.col("previous.sample_index")).alias("at"))))
    totals = ordered.groupBy("patient_id").agg(
        F.count("*").alias("beats"),
        F.count_if(F.col("origin") == "ventricular").alias("ventricular_beats"),
        F.count_if(F.col("origin") == "atrial").alias("atrial_beats"),
        F.avg(length).alias("mean_length"),
        pause.alias("pause"),
        F.stddev_samp(F.when(regular, length)).alias("deviation"),
    )
    longest = runs.where("origin = 'ventricular'").groupBy("patient_id").agg(F.max("beats").alias("longest"))
    rate = F.when(F.col("sampling_rate") != 0, F.col("sampling_rate"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return records.join(totals, "patient_id", "left").join(longest, "patient_id", "left").select(
        "patient_id",
        *[count(c).alias(c) for c in ("beats", "ventricular_beats", "atrial_beats")],
        (100.0 * F.col("ventricular_beats") / F.col("beats")).alias("ventricular_pct"),
        count("longest").alias("longest_ventricular_run"),
        (60.0 * rate / F.col("mean_length")).alias("mean_rate_bpm"),
        (F.col("pause.length") / rate).alias("longest_pause_s"),
        (-F.col("pause.at")).alias("pause_index"),
        (1000.0 * F.col("deviation") / rate).alias("sdnn_ms"),
    )


def ectopic_strips(runs: DataFrame, signals: DataFrame, lead_in_s: int = 3, length_s: int = 10) -> DataFrame:
    """The stretch of both leads around the start of each ectopic run, an amplitude for each position.

    ``runs`` are those of ``beat_runs``. Every position of a strip is looked up in the
    signals with a plain join, which costs as much as the strips are long, whatever
    the recordings' length.
    """
    ectopic = runs.where("origin != 'other'")
    start = F.col("start_index") - lead_in_s * F.col("sampling_rate")
    places = ectopic.select(
        "patient_id", "start_index", "origin", "beats", start.alias("strip_start"),
        F.explode(F.sequence(start, start + length_s * F.col("sampling_rate") - 1)).alias("sample_index"),
    )
    finite = lambda c: F.max(F.when(F.abs(F.col(c)) < float("inf"), F.col(c))).alias(c)
    stored = signals.groupBy("patient_id", "sample_index").agg(finite("channel_0"), finite("channel_1"))
    filled = places.join(stored, ["patient_id", "sample_index"], "left")
    strips = filled.groupBy("patient_id", "start_index", "origin", "beats", "strip_start").agg(
        F.sort_array(F.collect_list(F.struct("sample_index", "channel_0", "channel_1"))).alias("strip")
    )
    return strips.select("patient_id", "start_index", "origin", "beats", "strip_start", "strip.channel_0", "strip.channel_1")
