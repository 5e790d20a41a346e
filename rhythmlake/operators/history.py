"""Stored window history: latest versions, reconciliation with the alert table,
and per-day retrospective counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmlake.functions.scalar import utc_date


def window_log_latest(window_log: DataFrame) -> DataFrame:
    """Latest written version (by ``processing_ts``) of each (patient_id, window_start).

    ``max(struct(processing_ts, ...))`` is a partial aggregation, so re-written
    windows collapse map-side; ties on ``processing_ts`` resolve by the other
    columns, which makes the result deterministic and idempotent.
    """
    cols = window_log.columns
    rest = [c for c in cols if c not in ("processing_ts", "patient_id", "window_start")]
    kept = window_log.groupBy("patient_id", "window_start").agg(F.max(F.struct("processing_ts", *rest)).alias("_k"))
    return kept.select(*[F.col(c) if c in ("patient_id", "window_start") else F.col(f"_k.{c}") for c in cols])


def alert_reconciliation(latest_windows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alert windows present in only one store.

    ``latest_windows``: one version per window (``window_log_latest``);
    ``alerts``: one row per window (``alert_dedup``). A full outer equi-join on
    (patient_id, window_start); a null patient never matches.
    """
    audit = latest_windows.where(F.col("requires_alert")).select(
        "patient_id",
        "window_start",
        F.col("arrhythmia_type").alias("a_type"),
        F.col("severity").alias("a_sev"),
        F.lit(True).alias("in_audit"),
    )
    alert = alerts.select(
        F.col("patient_id").alias("b_patient"),
        F.col("window_start").alias("b_start"),
        F.col("arrhythmia_type").alias("b_type"),
        F.col("severity").alias("b_sev"),
        F.lit(True).alias("in_alerts"),
    )
    joined = audit.join(
        alert,
        (audit["patient_id"] == alert["b_patient"]) & (audit["window_start"] == alert["b_start"]),
        "full_outer",
    )
    only = joined.where(F.col("in_audit").isNull() | F.col("in_alerts").isNull())
    from_audit = F.col("in_audit").isNotNull()
    return only.select(
        F.when(from_audit, F.col("patient_id")).otherwise(F.col("b_patient")).alias("patient_id"),
        F.when(from_audit, F.col("window_start")).otherwise(F.col("b_start")).alias("window_start"),
        F.when(from_audit, F.lit("audit_only")).otherwise(F.lit("alerts_only")).alias("side"),
        F.when(from_audit, F.col("a_type")).otherwise(F.col("b_type")).alias("arrhythmia_type"),
        F.when(from_audit, F.col("a_sev")).otherwise(F.col("b_sev")).alias("severity"),
    )


def window_history_by_date(latest_windows: DataFrame) -> DataFrame:
    """Windows, alert decisions, poor-signal windows and mean rate per UTC day and patient."""
    return latest_windows.groupBy(utc_date(F.col("window_start")).alias("report_date"), "patient_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("requires_alert")).alias("alert_windows"),
        F.count_if(F.col("arrhythmia_type") == F.lit("Poor_Signal_Quality")).alias("poor_signal"),
        F.avg("heart_rate_bpm").alias("mean_heart_rate_bpm"),
    )
