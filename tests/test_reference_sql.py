"""Each query with reference SQL returns what that SQL returns, on clean and odd tables."""

import pytest

from rhythmlake.plans import detection, recordings, reference, stored
from tests.compare import assert_same, duckdb_frame
from tests.conftest import data_dir

QUERIES = {
    "message_decode": detection.message_decode,
    "rejected_messages": detection.rejected_messages,
    "window_features": detection.window_features,
    "tumbling_window_features": detection.tumbling_window_features,
    "classify_metrics": detection.classify_metrics,
    "alert_windows": detection.alert_windows,
    "rule_counts": detection.rule_counts,
    "annotated_samples": recordings.annotated_samples,
    "record_profile": recordings.record_profile,
    "row_counts": recordings.row_counts,
    "signal_slice": recordings.signal_slice,
    "annotation_slice": recordings.annotation_slice,
    "annotation_distribution": recordings.annotation_distribution,
    "top_annotations": recordings.top_annotations,
    "heart_rate_series": recordings.heart_rate_series,
    "heart_rate_summary": recordings.heart_rate_summary,
    "ectopic_runs": recordings.ectopic_runs,
    "holter_report": recordings.holter_report,
    "rr_variability": detection.rr_variability,
    "received_recordings": detection.received_recordings,
    "unplaced_samples": detection.unplaced_samples,
    "alert_episodes_daily": stored.alert_episodes_daily,
    "alert_dedup": stored.alert_dedup,
    "window_log_latest": stored.window_log_latest,
    "alert_reconciliation": stored.alert_reconciliation,
    "window_history_by_date": stored.window_history_by_date,
    "daily_alert_summary": stored.daily_alert_summary,
    "severe_alert_counts": stored.severe_alert_counts,
    "top_patient": stored.top_patient,
    "report_day_alerts": stored.report_day_alerts,
    "alert_episodes": stored.alert_episodes,
    "recent_windows": stored.recent_windows,
    "recent_alerts": stored.recent_alerts,
    "monitor_kpis": stored.monitor_kpis,
    "type_distribution": stored.type_distribution,
    "severity_distribution": stored.severity_distribution,
    "heart_rate_timeline": stored.heart_rate_timeline,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, name, folder):
    tables = data_dir(folder)
    got = QUERIES[name](spark, tables).toPandas()
    want = duckdb_frame(tables, reference.reference_sql(name))
    assert_same(got, want)
