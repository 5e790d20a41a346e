"""Jobs that write several datasets store what the single queries return."""

from rhythmlake.plans import jobs, recordings, stored
from tests.conftest import data_dir


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


def test_monitor_refresh(spark, scratch):
    tables = data_dir("sf0.01")
    manifest = {r["dataset"]: r["rows"] for r in jobs.refresh_monitor(spark, tables, scratch).collect()}
    for name in ("recent_alerts", "monitor_kpis", "type_distribution", "severity_distribution"):
        written = spark.read.parquet(f"{scratch}/{name}")
        assert manifest[name] == written.count() > 0
        assert same(written, getattr(stored, name)(spark, tables)), name
    assert manifest["latest_alert_table"] == min(8, manifest["recent_alerts"])


def test_exploration_report(spark, scratch):
    tables = data_dir("sf0.01")
    manifest = {r["dataset"]: r["rows"] for r in jobs.write_exploration(spark, tables, scratch).collect()}
    for name in ("record_profile", "annotation_distribution", "top_annotations", "heart_rate_summary", "annotation_slice"):
        written = spark.read.parquet(f"{scratch}/{name}")
        assert manifest[name] == written.count() > 0
        assert same(written, getattr(recordings, name)(spark, tables)), name
