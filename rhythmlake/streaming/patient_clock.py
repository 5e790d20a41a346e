"""Detection on a ward whose device clocks disagree.

A watermark over all messages follows the fastest clock and makes everybody else's
rows late. Here each patient has an own one: a row is left out of a window only
if an earlier row of the same patient lies the delay or more past the window's end,
and a window closes once the patient's latest event time is so far past it.

The state of a patient is that time and a few sums for each open window, nine at
most with the default settings. Sums go on in order of arrival, so results don't
depend on where micro-batches begin, to the last digit.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rhythmlake.config import DEFAULT_STREAM, DEFAULT_THRESHOLDS, DEFAULT_WINDOW, StreamSettings, Thresholds, WindowSpec
from rhythmlake.operators.features import finished_features
from rhythmlake.operators.rules import classify_windows
from rhythmlake.schemas import DETECTION_FIELDS
from rhythmlake.sinks.tables import overwrite_partitions
from rhythmlake.sources.messages import classify_messages
from rhythmlake.streaming.detection import DetectionTables, write_detection_batch
from rhythmlake.streaming.landing import LandingTables
from rhythmlake.streaming.source import file_stream, small_batches, spool_messages

ARRIVAL = ["arrived", "topic", "partition", "offset"]
#: What comes out of a micro-batch is a row for each of its patients, so few tasks store it, however many hold the state.
STORING_TASKS = 4
#: A patient's closed windows travel as JSON text, which keeps NaN and null apart.
CLOSED = (
    "array<struct<start: bigint, sample_count: bigint, mean_channel_0: double, std_channel_0: double, min_channel_0: double,"
    " max_channel_0: double, beat_count: bigint, arrhythmia_count: bigint, _types: array<string>>>"
)
OUTPUT = "patient_id string, rows bigint, late_rows bigint, dropped_rows bigint, late_window_slots bigint, closed string"
NEW_WINDOW = {"rows": 0, "n": 0, "shift": 0.0, "sum": 0.0, "squares": 0.0, "low": None, "high": None, "beats": 0, "flagged": 0, "types": []}


def _total(before: float, values: np.ndarray) -> float:
    """A sum continued one value after the other, as if it had never been interrupted."""
    return float(np.add.accumulate(np.concatenate([[before], values]))[-1])


def _extend(window: dict, rows: pd.DataFrame) -> dict:
    """A window's sums with further rows, which are in order of arrival."""
    x = rows["channel_0"].to_numpy(float)[rows["has_amplitude"].to_numpy(bool)]
    out = dict(window)
    if len(x):
        # Distances from the first amplitude keep the sum of squares exact enough.
        if not window["n"]:
            out["shift"] = float(x[0]) if math.isfinite(x[0]) else 0.0
        with np.errstate(invalid="ignore"):
            out["sum"] = _total(window["sum"], x - out["shift"])
            out["squares"] = _total(window["squares"], (x - out["shift"]) ** 2)
            known = [] if window["n"] == 0 else [window["low"]]
            out["low"] = float(np.fmin.reduce([*known, *x]))  # NaN counts as the largest number
            out["high"] = float(np.max([*([] if window["n"] == 0 else [window["high"]]), *x]))
    out["n"] += len(x)
    out["rows"] += len(rows)
    out["beats"] += int(rows["is_beat"].sum())
    out["flagged"] += int(rows["is_flagged"].sum())
    out["types"] = sorted({*window["types"], *rows["flagged_symbol"].dropna()})
    return out


def _closed(start: int, window: dict) -> dict:
    n, total = window["n"], window["sum"]
    squares = window["squares"] - total * total / n if n else 0.0
    return {
        "start": start,
        "sample_count": window["rows"],
        "mean_channel_0": window["shift"] + total / n if n else None,
        "std_channel_0": math.sqrt(0.0 if squares < 0 else squares / (n - 1)) if n > 1 else None,
        "min_channel_0": window["low"],
        "max_channel_0": window["high"],
        "beat_count": window["beats"],
        "arrhythmia_count": window["flagged"],
        "_types": window["types"],
    }


def _patient_step(spec: WindowSpec, delay_us: int) -> Callable[..., Iterator[pd.DataFrame]]:
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A micro-batch is bounded, and so are its rows of one patient.
        rows = pd.concat(list(batches)).sort_values(ARRIVAL, ignore_index=True)
        latest, text = state.get if state.exists else (None, "{}")
        windows = {int(start): window for start, window in json.loads(text).items()}
        time = rows["event_us"].to_numpy(np.int64)
        lowest = np.iinfo(np.int64).min
        reached = np.maximum.accumulate(np.concatenate([[lowest if latest is None else latest], time]))
        before, latest = reached[:-1], int(reached[-1])
        last = time - time % spec.slide_us
        slots = -(-spec.size_us // spec.slide_us)
        starts = last[:, None] - spec.slide_us * np.arange(slots)
        holds = starts + spec.size_us > time[:, None]
        late = holds & (before[:, None] >= starts + spec.size_us + delay_us)
        taken = holds & ~late
        for start in np.unique(starts[taken]).tolist():
            own = rows[(taken & (starts == start)).any(axis=1)]
            windows[start] = _extend(windows.get(start, NEW_WINDOW), own)
        ended = sorted(s for s in windows if s + spec.size_us + delay_us <= latest)
        closed = [_closed(s, windows.pop(s)) for s in ended]
        state.update((latest, json.dumps(windows)))
        yield pd.DataFrame(
            {
                "patient_id": [key[0]],
                "rows": [len(rows)],
                "late_rows": [int(late.any(axis=1).sum())],
                "dropped_rows": [int((~taken.any(axis=1)).sum())],
                "late_window_slots": [int(late.sum())],
                "closed": [json.dumps(closed)],
            }
        )

    return step


def patient_windows(raw: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, settings: StreamSettings = DEFAULT_STREAM) -> DataFrame:
    """For each patient of a micro-batch, how many rows were late, and the windows that closed, as JSON.

    ``raw`` is a stream of broker rows that keeps their order of arrival from one
    micro-batch to the next. Null is a patient of its own.
    """
    samples = classify_messages(raw.withColumnRenamed("timestamp", "arrived"), DETECTION_FIELDS, ARRIVAL)
    flagged = F.coalesce("is_arrhythmia", F.lit(False))
    rows = samples.where(F.col("reject_reason").isNull()).select(
        "patient_id",
        *ARRIVAL,
        F.unix_micros("event_time").alias("event_us"),
        "channel_0",
        F.col("channel_0").isNotNull().alias("has_amplitude"),
        F.coalesce(F.col("annotation") != "", F.lit(False)).alias("is_beat"),
        flagged.alias("is_flagged"),
        F.when(flagged, F.col("annotation")).alias("flagged_symbol"),
    )
    return rows.groupBy("patient_id").applyInPandasWithState(
        _patient_step(spec, settings.delay_us), OUTPUT, "latest bigint, windows string", "append", GroupStateTimeout.NoTimeout
    )


def closed_windows(patients: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """The window features in the rows of ``patient_windows``."""
    found = patients.select("patient_id", F.inline(F.from_json("closed", CLOSED)))
    found = found.withColumn("window_start", F.timestamp_micros("start"))
    return finished_features(found.withColumn("window_end", F.timestamp_micros(F.col("start") + spec.size_us)), spec)


def start_ward(
    raw: DataFrame,
    root: str,
    available_now: bool = False,
    spec: WindowSpec = DEFAULT_WINDOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    settings: StreamSettings = DEFAULT_STREAM,
) -> StreamingQuery:
    """Start detection by each patient's own clock; it feeds the same tables as the detection stream, and the late rows' one."""
    tables, lateness = DetectionTables(root), LandingTables(root).lateness

    def store(patients: DataFrame, batch_id: int) -> None:
        patients = patients.repartition(STORING_TASKS).persist()
        try:
            late = patients.drop("closed").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            overwrite_partitions(late, lateness, ["batch_id"])
            write_detection_batch(classify_windows(closed_windows(patients, spec), thresholds), batch_id, tables)
        finally:
            patients.unpersist()

    writer = patient_windows(raw, spec, settings).writeStream.queryName("ward").outputMode("append")
    writer = writer.option("checkpointLocation", tables.checkpoint).foreachBatch(store)
    writer = writer.trigger(**({"availableNow": True} if available_now else {"processingTime": settings.trigger_interval}))
    with small_batches(raw.sparkSession):
        return writer.start()


def drain_ward(spark: SparkSession, messages: DataFrame, root: str, settings: StreamSettings = DEFAULT_STREAM) -> DetectionTables:
    """Replay stored messages through ward detection in order of arrival."""
    spool_messages(messages, f"{root}/spool", settings.max_rows_per_batch)
    query = start_ward(file_stream(spark, f"{root}/spool"), root, True, settings=settings)
    query.awaitTermination()
    return DetectionTables(root)
