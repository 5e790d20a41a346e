"""Batch detection over the stored message table: decode, window, classify, alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmlake.config import DEFAULT_THRESHOLDS, DEFAULT_WINDOW, Thresholds, WindowSpec
from rhythmlake.operators import received
from rhythmlake.operators.alerts import alert_rows, split_by_contract
from rhythmlake.operators.beats import rr_variability as _rr_variability
from rhythmlake.operators.features import amplitude_quantiles as _amplitude_quantiles
from rhythmlake.operators.features import tumbling_window_features as _tumbling
from rhythmlake.operators.features import window_features as _window_features
from rhythmlake.operators.rules import classify_metrics as _classify_metrics
from rhythmlake.operators.rules import classify_windows
from rhythmlake.operators.rules import rule_counts as _rule_counts
from rhythmlake.schemas import DETECTION_FIELDS
from rhythmlake.session import detection_dir, use_utc
from rhythmlake.sinks.detection import store_detection
from rhythmlake.sources.messages import classify_messages, decode_messages, rejected_messages as _rejected
from rhythmlake.sources.tables import read_table


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """Stored broker rows; the setting ``rhythmlake.messages.tasks`` deals them over so many tasks.

    For tables stored as a few large row groups, each of which a single task
    would parse. Tables of many files need no such shuffle.
    """
    rows = read_table(spark, tables, "messages").select("value", "partition", "offset")
    tasks = spark.conf.get("rhythmlake.messages.tasks", None)
    return rows.repartition(int(tasks)) if tasks else rows


def message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every decodable message as a typed sample row with its UTC event time."""
    use_utc(spark)
    return decode_messages(messages(spark, tables))


def rejected_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that decoding drops, keyed by broker partition and offset, with the reason."""
    use_utc(spark)
    return _rejected(messages(spark, tables))


def detection_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded samples narrowed to the fields the window aggregation reads."""
    return decode_messages(messages(spark, tables), DETECTION_FIELDS)


def window_features(spark: SparkSession, tables: str, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """30 s windows sliding by 5 s per patient over all decoded messages."""
    use_utc(spark)
    return _window_features(detection_samples(spark, tables), spec)


def tumbling_window_features(spark: SparkSession, tables: str, size_s: int = 30) -> DataFrame:
    """Non-overlapping windows of ``size_s`` seconds per patient."""
    use_utc(spark)
    return _tumbling(detection_samples(spark, tables), size_s)


def classify_metrics(
    spark: SparkSession, tables: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Whole-symbol rule classification of the window features."""
    return _classify_metrics(window_features(spark, tables), thresholds)


def detect(
    spark: SparkSession,
    tables: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    processing_ts: Column | None = None,
    keep_rule: bool = False,
) -> DataFrame:
    """Classified windows (the audit rows) of the whole message table."""
    return classify_windows(window_features(spark, tables), thresholds, processing_ts, keep_rule)


def alert_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Alert rows of batch detection that the alert table can hold."""
    valid, _ = split_by_contract(alert_rows(detect(spark, tables)))
    return valid


def rejected_alert_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Alert rows the alert table would refuse, with the reason."""
    _, rejected = split_by_contract(alert_rows(detect(spark, tables)))
    return rejected


def rule_counts(spark: SparkSession, tables: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Windows and alerts per rule of the ten-rule table, zeros included."""
    return _rule_counts(detect(spark, tables, thresholds, keep_rule=True), thresholds)


def batch_detection(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Detect over the whole message table, store the outcome and return the stored audit rows.

    ``out`` is the folder of the detection tables (default: one that all runs
    share, under the shared folder); a rerun over ``tables`` replaces its rows.
    """
    return store_detection(detect(spark, tables), out or detection_dir(spark), tables, whole=True)


def rr_variability(spark: SparkSession, tables: str) -> DataFrame:
    """True beat-to-beat variability of every patient window, graded for possible atrial fibrillation."""
    use_utc(spark)
    return _rr_variability(decode_messages(messages(spark, tables), ["patient_id", "annotation"]))


def amplitude_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """A typical and a peak amplitude of every patient window."""
    use_utc(spark)
    return _amplitude_quantiles(decode_messages(messages(spark, tables), ["patient_id", "channel_0"]))


def _arrived_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded messages with ``arrival``, by which the broker's rows are in order."""
    use_utc(spark)
    arrival = F.struct("timestamp", "topic", "partition", "offset").alias("arrival")
    rows = read_table(spark, tables, "messages").select("value", arrival)
    read = ["patient_id", "sample_index", "channel_0", "channel_1", "sampling_rate", "annotation"]
    return classify_messages(rows, read, broker=["arrival"]).where("reject_reason is null")


def received_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """Received messages put together as recordings: each sample once, losses marked."""
    return received.received_recordings(_arrived_samples(spark, tables))


def unplaced_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded messages that no recording can take, counted by what they lack."""
    return received.unplaced_samples(_arrived_samples(spark, tables))
