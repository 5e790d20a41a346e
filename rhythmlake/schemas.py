"""Declared schemas of messages and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_FIELDS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sample_index", T.LongType()),
        T.StructField("channel_0", T.DoubleType()),
        T.StructField("channel_1", T.DoubleType()),
        T.StructField("sampling_rate", T.IntegerType()),
        T.StructField("annotation", T.StringType()),
        T.StructField("annotation_label", T.StringType()),
        T.StructField("is_arrhythmia", T.BooleanType()),
    ]
)
MESSAGE_FIELD_NAMES = [f.name for f in MESSAGE_FIELDS.fields]

# Fields the window aggregation reads; decoding only these keeps the JSON parse narrow.
DETECTION_FIELDS = ["patient_id", "timestamp", "channel_0", "annotation", "is_arrhythmia"]

BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

FEATURE_COLUMNS = [
    "patient_id",
    "sample_count",
    "mean_channel_0",
    "std_channel_0",
    "min_channel_0",
    "max_channel_0",
    "beat_count",
    "arrhythmia_count",
    "arrhythmia_types",
    "window_start",
    "window_end",
    "heart_rate_bpm",
    "rr_std_ms",
]
CLASS_COLUMNS = ["arrhythmia_type", "severity", "triggered_rule", "confidence", "requires_alert"]
PROCESSED_COLUMNS = FEATURE_COLUMNS + CLASS_COLUMNS + ["processing_ts"]

WINDOW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("sample_count", T.LongType()),
        T.StructField("mean_channel_0", T.DoubleType()),
        T.StructField("std_channel_0", T.DoubleType()),
        T.StructField("min_channel_0", T.DoubleType()),
        T.StructField("max_channel_0", T.DoubleType()),
        T.StructField("beat_count", T.LongType()),
        T.StructField("arrhythmia_count", T.LongType()),
        T.StructField("arrhythmia_types", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("heart_rate_bpm", T.DoubleType()),
        T.StructField("rr_std_ms", T.DoubleType()),
        T.StructField("arrhythmia_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("triggered_rule", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("requires_alert", T.BooleanType()),
        T.StructField("processing_ts", T.TimestampType()),
    ]
)

ALERT_COLUMNS = [
    "patient_id",
    "window_start",
    "window_end",
    "arrhythmia_type",
    "severity",
    "triggered_rule",
    "heart_rate_bpm",
    "rr_std_ms",
    "confidence",
    "beat_count",
    "arrhythmia_count",
]

ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("arrhythmia_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("triggered_rule", T.StringType()),
        T.StructField("heart_rate_bpm", T.DoubleType()),
        T.StructField("rr_std_ms", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("beat_count", T.IntegerType()),
        T.StructField("arrhythmia_count", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Widths the alert table enforces (VARCHAR limits); rows beyond them are rejected.
ALERT_WIDTHS = {"patient_id": 20, "arrhythmia_type": 60, "severity": 20, "triggered_rule": 150}
ALERT_REQUIRED = ["patient_id", "window_start", "window_end", "arrhythmia_type", "severity", "triggered_rule"]

SUMMARY_COUNT_COLUMNS = [
    "total_alerts",
    "critical_alerts",
    "high_alerts",
    "medium_alerts",
    "unique_patients",
    "bradycardia_count",
    "tachycardia_count",
    "afib_count",
    "vpc_count",
    "apc_count",
]

SUMMARY_LOG_SCHEMA = T.StructType(
    [T.StructField("summary_id", T.LongType()), T.StructField("report_date", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in SUMMARY_COUNT_COLUMNS]
    + [T.StructField("top_patient", T.StringType()), T.StructField("generated_at", T.TimestampType())]
)

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("sampling_rate", T.IntegerType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("channel_names", T.ArrayType(T.StringType())),
    ]
)
SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("sample_index", T.LongType()),
        T.StructField("channel_0", T.DoubleType()),
        T.StructField("channel_1", T.DoubleType()),
    ]
)
ANNOTATIONS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("sample_index", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)
