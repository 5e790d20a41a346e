"""Queries and jobs over the decoded recordings (records, signals, annotations)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmlake.config import DEFAULT_THRESHOLDS, DEFAULT_WINDOW, Thresholds, WindowSpec
from rhythmlake.operators import beats
from rhythmlake.operators import recordings as rec
from rhythmlake.operators.features import window_features
from rhythmlake.operators.rules import classify_windows
from rhythmlake.session import detection_dir, run_dir, use_utc
from rhythmlake.sinks.detection import store_detection
from rhythmlake.sinks.messages import publish_messages
from rhythmlake.sources.tables import read_table

# Start instant used to time replayed recordings when the caller gives none.
DEFAULT_BASE_TIME = "2026-05-04T00:00:00Z"


def base_instant(base_time: str | None) -> Column:
    return F.try_to_timestamp(F.lit(base_time or DEFAULT_BASE_TIME))


def records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "records")


def signals(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "signals")


def annotations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "annotations")


def first_record(spark: SparkSession, tables: str) -> Column:
    """The alphabetically first record name, as a scalar subquery (nothing is collected)."""
    first = records(spark, tables).agg(F.min("patient_id").alias("r"))
    return first.select("r").scalar()


def annotated_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Every recorded sample with its symbol, labels, flag, rate and cleaned amplitudes."""
    return rec.annotated_samples(signals(spark, tables), annotations(spark, tables), records(spark, tables))


def record_profile(spark: SparkSession, tables: str) -> DataFrame:
    return rec.record_profile(records(spark, tables), annotations(spark, tables))


def row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored samples per recording and in total (patient_id null)."""
    return rec.sample_counts(signals(spark, tables).select("patient_id"))


def signal_slice(
    spark: SparkSession, tables: str, record: str | None = None, start_s: int = 0, end_s: int = 10, lead: int = 0
) -> DataFrame:
    """One lead of one recording over [start, end) s (default: the first record, 0-10 s, lead 0)."""
    r = F.lit(record) if record is not None else first_record(spark, tables)
    return rec.signal_slice(signals(spark, tables), records(spark, tables), r, start_s, end_s, lead)


def annotation_slice(
    spark: SparkSession, tables: str, record: str | None = None, start_s: int = 0, end_s: int = 10
) -> DataFrame:
    r = F.lit(record) if record is not None else first_record(spark, tables)
    return rec.annotation_slice(annotations(spark, tables), records(spark, tables), r, start_s, end_s)


def annotation_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return rec.annotation_distribution(annotations(spark, tables))


def top_annotations(spark: SparkSession, tables: str, n: int = 12) -> DataFrame:
    return rec.top_annotations(annotation_distribution(spark, tables), n)


def heart_rate_series(spark: SparkSession, tables: str) -> DataFrame:
    return rec.heart_rate_series(annotations(spark, tables), records(spark, tables))


def heart_rate_summary(spark: SparkSession, tables: str) -> DataFrame:
    return rec.heart_rate_summary(heart_rate_series(spark, tables))


def record_messages(
    spark: SparkSession,
    tables: str,
    base_time: str | None = None,
    names: Sequence[str] | None = None,
    cap: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stored recordings published as keyed JSON messages, in per-patient sample order.

    Messages and their counts are stored in ``out``, a new folder (default: one
    under the shared folder).
    """
    use_utc(spark)
    samples = rec.select_records(annotated_samples(spark, tables), names, cap)
    messages = rec.record_messages(samples, base_instant(base_time))
    return rec.in_patient_order(publish_messages(messages, out or run_dir(spark, "record_messages")))


def annotated_messages_preview(
    spark: SparkSession,
    tables: str,
    record: str | None = None,
    sample_index: int = 0,
    base_time: str | None = None,
) -> DataFrame:
    """The message(s) a device would send for one sample of one recording."""
    use_utc(spark)
    r = F.lit(record) if record is not None else first_record(spark, tables)
    picked = signals(spark, tables).where((F.col("patient_id") == r) & (F.col("sample_index") == sample_index))
    samples = rec.annotated_samples(picked, annotations(spark, tables), records(spark, tables))
    return rec.record_messages(samples, base_instant(base_time))


def archive_detection_windows(
    samples: DataFrame,
    base_time: Column,
    spec: WindowSpec = DEFAULT_WINDOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classified windows of annotated samples timed from ``base_time``."""
    timed = rec.with_event_time(samples, base_time).select(
        "patient_id", "event_time", "channel_0", "annotation", "is_arrhythmia"
    )
    return classify_windows(window_features(timed, spec), thresholds)


def archive_detection(
    spark: SparkSession, tables: str, base_time: str | None = None, out: str | None = None
) -> DataFrame:
    """Batch detection over stored recordings, each timed from the same start instant.

    Stores the outcome like ``batch_detection`` and returns the stored audit
    rows; a rerun of the same records and start replaces theirs.
    """
    use_utc(spark)
    windows = archive_detection_windows(annotated_samples(spark, tables), base_instant(base_time))
    return store_detection(windows, out or detection_dir(spark), f"{tables} from {base_time or DEFAULT_BASE_TIME}", whole=True)


def beat_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Heartbeats found in the stored signals, for recordings without expert marks."""
    return beats.detect_beats(signals(spark, tables), records(spark, tables))


def _beats(spark: SparkSession, tables: str) -> DataFrame:
    return beats.annotated_beats(annotations(spark, tables), records(spark, tables))


def ectopic_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of successive ventricular or atrial beats in every recording."""
    return beats.ectopic_runs(beats.beat_runs(_beats(spark, tables)))


def holter_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every recording in one row for the cardiologist."""
    marked = _beats(spark, tables)
    return beats.holter_report(marked, beats.beat_runs(marked), records(spark, tables))


def ectopic_strips(spark: SparkSession, tables: str, lead_in_s: int = 3, length_s: int = 10) -> DataFrame:
    """The two-lead signal strip around every ectopic run, for a clinician to look at."""
    return beats.ectopic_strips(beats.beat_runs(_beats(spark, tables)), signals(spark, tables), lead_in_s, length_s)


def ventricular_beats(spark: SparkSession, tables: str) -> DataFrame:
    """Which of the marked beats look ventricular in the signal, whatever their marks say."""
    return beats.ventricular_beats(_beats(spark, tables), signals(spark, tables))
