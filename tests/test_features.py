"""Window features on small hand-built inputs, including odd rows."""

import math

from pyspark.sql import functions as F

from rhythmlake.config import WindowSpec
from rhythmlake.operators.features import streaming_window_features, window_features

BASE_US = 1_777_852_800_000_000  # 2026-05-04T00:00:00Z, on a 5 s boundary


def samples(spark, rows):
    df = spark.createDataFrame(
        rows, "patient_id string, us bigint, channel_0 double, annotation string, is_arrhythmia boolean"
    )
    return df.select("patient_id", F.timestamp_micros("us").alias("event_time"), "channel_0", "annotation", "is_arrhythmia")


def test_steady_rhythm(spark):
    # 100 s at 360 Hz, a beat every 300 samples, flat signal.
    rows = [("P", BASE_US + round(i * 1e6 / 360), 0.1, "N" if i % 300 == 0 else "", False) for i in range(36000)]
    out = window_features(samples(spark, rows)).orderBy("window_start").collect()
    assert len(out) == 25
    full = [r for r in out if r["sample_count"] == 10800]
    assert len(full) == 15
    assert {r["heart_rate_bpm"] for r in full} == {72.0}
    assert [r["heart_rate_bpm"] for r in out[:5]] == [12.0, 24.0, 36.0, 48.0, 60.0]


def test_one_sample(spark):
    out = window_features(samples(spark, [("P", BASE_US + 100_000_000, 0.5, "", None)])).collect()
    starts = sorted((r["window_start"].timestamp() - BASE_US / 1e6) for r in out)
    assert starts == [75.0, 80.0, 85.0, 90.0, 95.0, 100.0]
    assert all(r["std_channel_0"] is None and r["rr_std_ms"] is None for r in out)


def test_pane_path_equals_window_grouping(spark):
    rows = []
    for p in ("A", "B", None):
        for i in range(2000):
            rows.append((p, BASE_US + i * 37_000 + (hash(p) % 7) * 1000, math.sin(i) if i % 97 else None,
                         "V" if i % 211 == 0 else ("N" if i % 50 == 0 else ("" if i % 13 else None)), i % 211 == 0))
    df = samples(spark, rows)
    a = {(r["patient_id"], r["window_start"]): r for r in window_features(df).collect()}
    b = {(r["patient_id"], r["window_start"]): r for r in streaming_window_features(df).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("sample_count", "beat_count", "arrhythmia_count", "arrhythmia_types", "min_channel_0", "max_channel_0"):
            assert a[k][c] == b[k][c], (k, c)
        for c in ("mean_channel_0", "std_channel_0"):
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or abs(x - y) < 1e-9, (k, c, x, y)


def test_nan_propagates(spark):
    rows = [("P", BASE_US, float("nan"), "", False), ("P", BASE_US + 1000, 1.0, "", False)]
    r = window_features(samples(spark, rows), WindowSpec(30, 30)).first()
    assert math.isnan(r["mean_channel_0"]) and math.isnan(r["max_channel_0"]) and r["min_channel_0"] == 1.0


def test_tumbling_counts_every_row_once(spark):
    rows = [("P", BASE_US + i * 1_234_567, 0.0, "", False) for i in range(500)]
    df = samples(spark, rows)
    for size in (7, 30, 60):
        total = window_features(df, WindowSpec(size, size)).agg(F.sum("sample_count")).first()[0]
        assert total == 500


def test_sliding_windows_count_each_row_six_times(spark):
    rows = [(p, BASE_US + i * 777_777, 0.0, "", False) for p in ("A", "B") for i in range(300)]
    total = window_features(samples(spark, rows)).agg(F.sum("sample_count")).first()[0]
    assert total == 6 * len(rows)
