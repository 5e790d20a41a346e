"""Multi-dataset jobs: the live monitor refresh and the recording exploration report.

Each writes its datasets as tables under an output folder and returns a
manifest (dataset, rows) read back from what was written.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rhythmlake.operators import monitor
from rhythmlake.operators.recordings import heart_rate_summary
from rhythmlake.plans import recordings, stored
from rhythmlake.session import run_dir, use_utc
from rhythmlake.sinks.tables import overwrite


def _write_all(spark: SparkSession, datasets: dict[str, DataFrame], out: str) -> DataFrame:
    for name, df in datasets.items():
        overwrite(df, f"{out}/{name}")
    manifest = None
    for name in datasets:
        counted = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        )
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest.withColumn("written_at", F.current_timestamp())


def refresh_monitor(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """One refresh of every monitor dataset from the stored window history and alert table.

    The recent windows and alerts are cut once (top-n of each table) and
    checkpointed, so every panel reads the same few hundred rows.
    """
    use_utc(spark)
    windows = stored.recent_windows(spark, tables).checkpoint(eager=True)
    alert_cut = stored.alert_log(spark, tables).orderBy(
        F.col("window_start").desc(), F.col("patient_id").asc(), F.col("alert_id").asc()
    ).limit(monitor.RECENT_ALERTS).checkpoint(eager=True)
    alerts = monitor.recent_alerts(alert_cut)
    datasets = {
        "recent_windows": windows,
        "recent_alerts": alerts,
        "monitor_kpis": monitor.monitor_kpis(windows, alerts),
        "type_distribution": monitor.type_distribution(windows),
        "severity_distribution": monitor.severity_distribution(alerts),
        "heart_rate_timeline": monitor.heart_rate_timeline(windows),
        "latest_alert_table": monitor.alert_display(alerts.where(F.col("rank") <= 8)),
    }
    return _write_all(spark, datasets, out)


def run_monitor(
    spark: SparkSession,
    tables: str,
    out: str,
    interval_s: float = 10.0,
    refreshes: int | None = None,
    on_refresh: Callable[[DataFrame], None] | None = None,
) -> None:
    """Refresh the monitor datasets every ``interval_s`` seconds (forever when ``refreshes`` is None)."""
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        manifest = refresh_monitor(spark, tables, out)
        if on_refresh is not None:
            on_refresh(manifest)
        done += 1
        if refreshes is None or done < refreshes:
            time.sleep(max(0.0, interval_s - (time.monotonic() - started)))


def monitor_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """One monitor refresh into a fresh run folder; returns the dataset manifest."""
    return refresh_monitor(spark, tables, run_dir(spark, "monitor_refresh"))


def write_exploration(
    spark: SparkSession, tables: str, out: str, record: str | None = None, start_s: int = 0, end_s: int = 10
) -> DataFrame:
    """Record profiles, symbol frequencies, heart-rate series and summaries, and signal and
    annotation slices of one record (default: the first), written under ``out``."""
    use_utc(spark)
    series = recordings.heart_rate_series(spark, tables).checkpoint(eager=True)
    datasets = {
        "record_profile": recordings.record_profile(spark, tables),
        "annotation_distribution": recordings.annotation_distribution(spark, tables),
        "top_annotations": recordings.top_annotations(spark, tables),
        "heart_rate_series": series,
        "heart_rate_summary": heart_rate_summary(series),
        "signal_slice_lead_0": recordings.signal_slice(spark, tables, record, start_s, end_s, 0),
        "signal_slice_lead_1": recordings.signal_slice(spark, tables, record, start_s, end_s, 1),
        "annotation_slice": recordings.annotation_slice(spark, tables, record, start_s, end_s),
    }
    return _write_all(spark, datasets, out)


def exploration_report(spark: SparkSession, tables: str) -> DataFrame:
    """The exploration datasets in a fresh run folder; returns the dataset manifest."""
    return write_exploration(spark, tables, run_dir(spark, "exploration_report"))
