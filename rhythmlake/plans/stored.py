"""Queries and jobs over the stored window history, alert table and summary table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmlake.operators import history, monitor, reports
from rhythmlake.operators.alerts import alert_dedup as _alert_dedup
from rhythmlake.operators.alerts import alert_episodes as _alert_episodes
from rhythmlake.operators.alerts import alert_episodes_daily as _alert_episodes_daily
from rhythmlake.schemas import ALERT_LOG_SCHEMA, SUMMARY_LOG_SCHEMA, WINDOW_LOG_SCHEMA
from rhythmlake.session import run_dir, use_utc
from rhythmlake.sinks.tables import overwrite_partitions
from rhythmlake.sources.tables import read_declared, read_if_written, read_or_empty, table_path

WINDOW_KEY = ("patient_id", "window_start")


def window_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_declared(spark, table_path(tables, "window_log"), WINDOW_LOG_SCHEMA)


def alert_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_declared(spark, table_path(tables, "alert_log"), ALERT_LOG_SCHEMA)


def summary_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_declared(spark, table_path(tables, "summary_log"), SUMMARY_LOG_SCHEMA)


# History


def alert_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts without replayed duplicates: first insertion of each patient window."""
    return _alert_dedup(alert_log(spark, tables))


def window_log_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest written version of each stored patient window."""
    return history.window_log_latest(window_log(spark, tables))


def alert_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Alert windows recorded in only one of the window history and the alert table."""
    use_utc(spark)
    # Only what the comparison reads goes through the shuffles.
    windows = window_log(spark, tables).select(*WINDOW_KEY, "processing_ts", "requires_alert", "arrhythmia_type", "severity")
    alerts = alert_log(spark, tables).select("alert_id", *WINDOW_KEY, "arrhythmia_type", "severity")
    return history.alert_reconciliation(history.window_log_latest(windows), _alert_dedup(alerts))


def window_history_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Stored windows and alert decisions per UTC day and patient."""
    read = [*WINDOW_KEY, "processing_ts", "requires_alert", "arrhythmia_type", "heart_rate_bpm"]
    return history.window_history_by_date(history.window_log_latest(window_log(spark, tables).select(*read)))


def alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Overlapping or touching alert windows of one patient and type merged into episodes."""
    return _alert_episodes(alert_log(spark, tables))


def alert_episodes_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Alert episodes by UTC day and type, which a report should show instead of overlapping windows."""
    return _alert_episodes_daily(alert_episodes(spark, tables))


# Daily report


def daily_alert_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_alert_summary(alert_log(spark, tables))


def daily_unique_patients_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_unique_patients_approx(alert_log(spark, tables))


def add_daily_patients(alerts: DataFrame, folder: str) -> None:
    """Store one summary of the patients for each date that ``alerts`` covers; other dates stay as they are.

    Give it the whole of a new day's alerts; those of earlier days needn't be read again.
    """
    overwrite_partitions(reports.daily_patients(alerts), folder, ["report_date"])


def active_alert_patients(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """About how many patients had alerts in the week and month up to each day.

    Summaries of the stored alerts' days go to ``folder`` (default: a new one), and the answer comes from all it holds.
    """
    folder = folder or run_dir(spark, "daily_patients")
    add_daily_patients(alert_log(spark, tables), folder)
    return reports.active_patients(spark.read.schema("patients binary, report_date date").parquet(folder))


def severe_alert_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.severe_alert_counts(alert_log(spark, tables))


def top_patient(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_patient(reports.severe_alert_counts(alert_log(spark, tables)))


def report_day_alerts(spark: SparkSession, tables: str, day: dt.date | str | None = None) -> DataFrame:
    """Critical and High alerts of one UTC day (default: the first day with alerts)."""
    alerts = reports.with_report_date(alert_log(spark, tables))
    severe = alerts.where(F.col("severity").isin(*reports.SEVERE))
    if day is not None:
        d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
        start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        # The instant range reaches the Parquet scan as pushed filters.
        in_day = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(start + dt.timedelta(days=1)))
        picked = severe.where(in_day)
    else:
        first = alerts.agg(F.min("report_date").alias("report_date"))
        picked = severe.join(F.broadcast(first), "report_date", "left_semi")
    return picked.select(*ALERT_LOG_SCHEMA.fieldNames())


def write_daily_report(
    spark: SparkSession,
    tables: str,
    summary_table: str,
    first_date: dt.date | str | None = None,
    last_date: dt.date | str | None = None,
) -> DataFrame:
    """Upsert the report rows into a summary table partitioned by ``report_date``.

    Only the reported dates' partitions are rewritten (dynamic partition
    overwrite); a rerun for the same dates changes nothing but ``generated_at``.
    Returns the rows written.
    """
    stored = read_if_written(spark, summary_table, SUMMARY_LOG_SCHEMA)
    lo = F.lit(first_date).cast("date") if first_date is not None else None
    hi = F.lit(last_date).cast("date") if last_date is not None else None
    # The summary table is both read and rewritten: cut the lineage first
    # (reliable checkpoint in the shared checkpoint folder).
    fresh = reports.daily_report(alert_log(spark, tables), stored, lo, hi).checkpoint(eager=True)
    overwrite_partitions(fresh, summary_table, ["report_date"])
    return fresh


def _summary_table(spark: SparkSession, tables: str) -> str:
    """A new summary table with the stored rows, for runs that aren't given one to write to."""
    path = f"{run_dir(spark, 'summary')}/summary_log.parquet"
    summary_log(spark, tables).write.partitionBy("report_date").parquet(path)
    return path


def daily_report(
    spark: SparkSession,
    tables: str,
    first_date: dt.date | str | None = None,
    last_date: dt.date | str | None = None,
    summary_table: str | None = None,
) -> DataFrame:
    """One summary row per UTC day of the range, with the top patient, merged into the summary table.

    Without a ``summary_table``, into a copy of the stored one.
    """
    return write_daily_report(spark, tables, summary_table or _summary_table(spark, tables), first_date, last_date)


def summary_upsert(spark: SparkSession, tables: str, summary_table: str | None = None) -> DataFrame:
    """The summary table as stored once the fresh daily report is merged into it."""
    summary_table = summary_table or _summary_table(spark, tables)
    write_daily_report(spark, tables, summary_table)
    return read_declared(spark, summary_table, SUMMARY_LOG_SCHEMA)


# Monitor


def recent_windows(spark: SparkSession, tables: str, n: int = monitor.RECENT_WINDOWS) -> DataFrame:
    return monitor.recent_windows(read_or_empty(spark, table_path(tables, "window_log"), WINDOW_LOG_SCHEMA), n)


def recent_alerts(spark: SparkSession, tables: str, n: int = monitor.RECENT_ALERTS) -> DataFrame:
    return monitor.recent_alerts(read_or_empty(spark, table_path(tables, "alert_log"), ALERT_LOG_SCHEMA), n)


def monitor_kpis(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return monitor.monitor_kpis(recent_windows(spark, tables), recent_alerts(spark, tables))


def type_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return monitor.type_distribution(recent_windows(spark, tables))


def severity_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return monitor.severity_distribution(recent_alerts(spark, tables))


def heart_rate_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return monitor.heart_rate_timeline(recent_windows(spark, tables))


def table_preview(spark: SparkSession, tables: str) -> DataFrame:
    return monitor.table_preview(alert_log(spark, tables))
