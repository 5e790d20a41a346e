"""Estimates from mergeable sketches, held against exact figures."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rhythmlake.operators import reports
from rhythmlake.plans import detection, stored
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amplitude_quantiles(spark, folder):
    tables = data_dir(folder)
    found = detection.amplitude_quantiles(spark, tables)
    samples = detection.message_decode(spark, tables).where("channel_0 is not null and not isnan(channel_0)")
    inside = (F.col("s.event_time") >= F.col("q.window_start")) & (F.col("s.event_time") < F.col("q.window_end"))
    rows = found.alias("q").join(samples.alias("s"), F.col("q.patient_id").eqNullSafe(F.col("s.patient_id")) & inside)
    counts = [F.count("*").alias("n"), F.first("amplitudes").alias("amplitudes"), F.first(F.col("median_channel_0") <= F.col("p95_channel_0")).alias("ordered")]
    for q, column in ((50, "median_channel_0"), (95, "p95_channel_0")):
        counts += [F.count_if(F.col("channel_0") <= F.col(column)).alias(f"below_{q}"), F.count_if(F.col("channel_0") >= F.col(column)).alias(f"above_{q}")]
    exact = rows.groupBy("q.patient_id", "q.window_start").agg(*counts).toPandas()
    assert len(exact) == found.count() > 0
    assert (exact.n == exact.amplitudes).all() and exact.ordered.all()
    for q in (50, 95):
        assert (exact[f"below_{q}"] >= (q / 100 - 0.02) * exact.n).all() and (exact[f"above_{q}"] >= (1 - q / 100 - 0.02) * exact.n).all()


def alerts_of(spark, days):
    rows = [(f"P{p}", dt.datetime(2026, 5, day, 23, 59)) for day, patients in days.items() for p in patients]
    return spark.createDataFrame(rows, "patient_id string, window_start timestamp")


def test_patients_active_over_several_days(spark, scratch):
    days = {1: range(1000), 2: range(900, 3000), 5: range(10), 12: range(5000, 5100)}
    folder = f"{scratch}/daily"
    stored.add_daily_patients(alerts_of(spark, {d: days[d] for d in (1, 2, 5)}), folder)
    read = lambda: reports.active_patients(spark.read.schema("patients binary, report_date date").parquet(folder)).toPandas()
    before = read()
    stored.add_daily_patients(alerts_of(spark, {12: days[12]}), folder)
    after = read()
    assert len(before) == 10 and len(after) == 24
    # A later day changes no earlier row.
    pd.testing.assert_frame_equal(*[f[f.report_date <= dt.date(2026, 5, 5)].sort_values(["report_date", "days"]).reset_index(drop=True) for f in (before, after)])
    for r in after.itertuples():
        exact = len({p for day, patients in days.items() if r.report_date.day - r.days < day <= r.report_date.day for p in patients})
        assert abs(r.patients_approx - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_no_alerts_no_active_patients(spark):
    days = reports.daily_patients(alerts_of(spark, {1: [1]}).limit(0))
    assert reports.active_patients(days).count() == 0
