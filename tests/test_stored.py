"""Laws of the stored-table jobs, on the odd tables and on small built inputs."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rhythmlake.operators import reports
from rhythmlake.operators.history import window_log_latest
from rhythmlake.plans import recordings, stored
from rhythmlake.sources.messages import decode_messages
from rhythmlake.schemas import SUMMARY_LOG_SCHEMA
from tests.conftest import data_dir

ODD = "odd"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_episodes_never_overlap_or_touch(spark):
    ep = stored.alert_episodes(spark, data_dir(ODD)).toPandas().sort_values(
        ["patient_id", "arrhythmia_type", "episode_start"])
    for _, g in ep.groupby(["patient_id", "arrhythmia_type"]):
        starts, ends = list(g.episode_start), list(g.episode_end)
        assert all(s > e for s, e in zip(starts[1:], ends[:-1]))
    total = stored.alert_log(spark, data_dir(ODD)).count()
    assert int(ep.alerts.sum()) == total


def test_approximate_distinct_within_bound(spark):
    alerts = stored.alert_log(spark, data_dir("sf0.1"))
    exact = {r["report_date"]: r["unique_patients"] for r in reports.daily_alert_summary(alerts).collect()}
    approx = {r["report_date"]: r["unique_patients_approx"]
              for r in reports.daily_unique_patients_approx(alerts).collect()}
    assert exact.keys() == approx.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= (2 if n < 40 else 0.05 * n)


def test_daily_report_upsert_is_idempotent(spark, scratch):
    tables = data_dir("sf0.01")
    target = f"{scratch}/summary"
    stored.summary_log(spark, tables).write.partitionBy("report_date").parquet(target)
    first = stored.write_daily_report(spark, tables, target)
    dates = {r["report_date"] for r in first.collect()}
    after1 = spark.read.parquet(target).drop("generated_at")
    snapshot = rows(after1.select(sorted(after1.columns)))
    stored.write_daily_report(spark, tables, target)
    after2 = spark.read.parquet(target).drop("generated_at")
    assert snapshot == rows(after2.select(sorted(after2.columns)))
    assert after2.groupBy("report_date").count().where("count > 1").count() == 0
    kept = stored.summary_log(spark, tables).where(~F.col("report_date").isin(list(dates)))
    assert rows(kept.drop("generated_at").select(sorted(after2.columns))) == rows(
        after2.where(~F.col("report_date").isin(list(dates))).select(sorted(after2.columns)))


def test_upsert_returns_the_stored_table(spark):
    tables = data_dir("sf0.01")
    report, merged = stored.daily_report(spark, tables), stored.summary_upsert(spark, tables)
    expected = reports.summary_upsert(stored.summary_log(spark, tables), report)
    assert rows(merged.drop("generated_at")) == rows(expected.drop("generated_at"))


def test_quiet_day_and_ties(spark):
    t = dt.datetime
    alerts = spark.createDataFrame(
        [(1, "P2", t(2026, 5, 4, 23, 59, 45), "Bradycardia", "Critical"),
         (2, "P1", t(2026, 5, 4, 10), "Tachycardia", "High"),
         (3, "P3", t(2026, 5, 6, 10), "Tachycardia", "Medium")],
        "alert_id bigint, patient_id string, window_start timestamp, arrhythmia_type string, severity string",
    )
    empty = spark.createDataFrame([], SUMMARY_LOG_SCHEMA)
    out = {r["report_date"].isoformat(): r for r in reports.daily_report(alerts, empty).collect()}
    assert sorted(out) == ["2026-05-04", "2026-05-05", "2026-05-06"]
    assert out["2026-05-04"]["top_patient"] == "P1" and out["2026-05-04"]["total_alerts"] == 2
    assert out["2026-05-05"]["total_alerts"] == 0 and out["2026-05-05"]["top_patient"] == "None"
    assert out["2026-05-06"]["top_patient"] == "None" and out["2026-05-06"]["medium_alerts"] == 1
    assert len({r["summary_id"] for r in out.values()}) == 3


def test_table_preview_rows_come_from_the_table(spark):
    preview = stored.table_preview(spark, data_dir(ODD))
    table = set(map(tuple, stored.alert_log(spark, data_dir(ODD)).collect()))
    got = list(map(tuple, preview.collect()))
    assert len(got) == 10 and set(got) <= table and len({g[0] for g in got}) == 10


def test_record_messages_parse_back_and_keep_order(spark):
    msgs = recordings.record_messages(spark, data_dir("sf0.001"), cap=500)
    back = decode_messages(msgs.select("value")).drop("event_time")
    cols = [c for c in back.columns]
    assert rows(back) == rows(msgs.select(*cols))
    assert msgs.where(~F.col("timestamp").rlike(r"\.\d{6}\+00:00$")).count() == 0
    pdf = msgs.select("patient_id", "sample_index").toPandas()
    for _, g in pdf.groupby("patient_id", sort=False):
        assert list(g.sample_index) == sorted(g.sample_index)


def test_heart_rate_grid_edges(spark):
    recs = spark.createDataFrame([("R60", 10, 600, ["MLII", "V5"]), ("R30", 10, 300, ["MLII", "V5"])],
                                 "patient_id string, sampling_rate int, n_samples bigint, channel_names array<string>")
    anns = spark.createDataFrame([("R60", 0, 5, "N"), ("R60", 1, 5, "N"), ("R60", 2, 100, "/")],
                                 "patient_id string, ordinal long, sample_index long, symbol string")
    from rhythmlake.operators.recordings import heart_rate_series
    out = {(r["patient_id"], r["time_s"]): r["beats"] for r in heart_rate_series(anns, recs).collect()}
    assert sorted(out) == [("R60", t) for t in range(0, 30, 5)]
    assert out[("R60", 0)] == 2 and out[("R60", 5)] == 0


def test_unreadable_summary_table_is_no_empty_one(spark, scratch):
    """New ids must not start over because the stored ones can't be read."""
    (Path(scratch) / "summary").mkdir()
    (Path(scratch) / "summary" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="parquet|PARQUET|footer|Parquet"):
        stored.write_daily_report(spark, data_dir("sf0.001"), f"{scratch}/summary")
