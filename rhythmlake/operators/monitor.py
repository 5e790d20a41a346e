"""Live-monitor datasets over the stored window history and alert table.

The monitor reads only the latest windows and alerts; each is a top-n
(``TakeOrderedAndProject``: every partition keeps n rows, one task merges
n x partitions), so the work is one scan of the table and nothing unbounded
reaches a single task. Everything after the cut operates on at most n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_WINDOWS = 600
RECENT_ALERTS = 200
NO_TIME = "—"  # em dash shown when there is no window yet


def recent_windows(window_log: DataFrame, n: int = RECENT_WINDOWS) -> DataFrame:
    """Latest ``n`` stored windows by window_start (patient_id, then newest write,
    break ties), returned oldest first."""
    cut = window_log.orderBy(
        F.col("window_start").desc(), F.col("patient_id").asc_nulls_last(), F.col("processing_ts").desc()
    ).limit(n)
    return cut.orderBy(
        F.col("window_start").asc(), F.col("patient_id").desc_nulls_first(), F.col("processing_ts").asc()
    )


def recent_alerts(alert_log: DataFrame, n: int = RECENT_ALERTS) -> DataFrame:
    """Latest ``n`` alerts, newest first, with the eight displayed columns and a rank."""
    order = [F.col("window_start").desc(), F.col("patient_id").asc(), F.col("alert_id").asc()]
    cut = alert_log.orderBy(*order).limit(n)
    return cut.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "patient_id",
        "window_start",
        "arrhythmia_type",
        "severity",
        "triggered_rule",
        "heart_rate_bpm",
        "beat_count",
        "arrhythmia_count",
    )


def monitor_kpis(windows: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: windows, distinct patients, alerts, critical alerts, latest window time (HH:MM:SS UTC).

    Both inputs are already cut to the recent rows; their counts meet in one
    aggregation over a union instead of a join.
    """
    w = windows.select(
        F.lit(1).alias("is_window"), "patient_id", "window_start", F.lit(None).cast("string").alias("severity")
    )
    a = alerts.select(
        F.lit(0).alias("is_window"),
        F.lit(None).cast("string").alias("patient_id"),
        F.lit(None).cast("timestamp").alias("window_start"),
        "severity",
    )
    both = w.unionByName(a)
    agg = both.agg(
        F.count_if(F.col("is_window") == 1).alias("windows"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(F.col("is_window") == 0).alias("alerts"),
        F.count_if(F.col("severity") == F.lit("Critical")).alias("critical"),
        F.max("window_start").alias("_last"),
    )
    return agg.select(
        F.col("windows").cast("bigint"),
        F.col("patients").cast("bigint"),
        F.col("alerts").cast("bigint"),
        F.col("critical").cast("bigint"),
        F.coalesce(F.date_format("_last", "HH:mm:ss"), F.lit(NO_TIME)).alias("last_ts"),
    )


def _ranked_counts(df: DataFrame, col: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(col).asc()))
    return counts.select(rank.cast("int").alias("rank"), col, F.col("count").cast("bigint"))


def type_distribution(windows: DataFrame) -> DataFrame:
    """Recent windows per detection type, most frequent first."""
    return _ranked_counts(windows, "arrhythmia_type")


def severity_distribution(alerts: DataFrame) -> DataFrame:
    """Recent alerts per severity, most frequent first."""
    return _ranked_counts(alerts, "severity")


def heart_rate_timeline(windows: DataFrame) -> DataFrame:
    """Per-patient rate series in time order, with the type (null as 'UNKNOWN') for colouring."""
    seq = F.row_number().over(Window.partitionBy("patient_id").orderBy("window_start", "processing_ts"))
    return windows.select(
        "patient_id",
        seq.cast("int").alias("seq"),
        "window_start",
        "heart_rate_bpm",
        F.coalesce(F.col("arrhythmia_type"), F.lit("UNKNOWN")).alias("arrhythmia_type"),
    )


def alert_display(alerts: DataFrame) -> DataFrame:
    """Five columns of the alert panel, rate to one decimal (ties to even)."""
    return alerts.select(
        F.col("patient_id").alias("Patient"),
        F.col("arrhythmia_type").alias("Type"),
        F.col("severity").alias("Severity"),
        F.bround("heart_rate_bpm", 1).alias("HR (bpm)"),
        F.col("triggered_rule").alias("Rule"),
    )


def table_preview(table: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a stored table, unchanged: a cheap check that it is being written."""
    return table.limit(n)
