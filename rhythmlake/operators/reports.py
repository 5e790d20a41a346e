"""Daily alert reporting: summaries, severe counts, top patient, upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhythmlake.functions.scalar import utc_date
from rhythmlake.schemas import SUMMARY_COUNT_COLUMNS

SEVERE = ("Critical", "High")
TYPE_COUNTS = {
    "bradycardia_count": "Bradycardia",
    "tachycardia_count": "Tachycardia",
    "afib_count": "Possible_AFib",
    "vpc_count": "Ventricular_Premature_Contraction",
    "apc_count": "Atrial_Premature_Beat",
}
SEVERITY_COUNTS = {"critical_alerts": "Critical", "high_alerts": "High", "medium_alerts": "Medium"}


def with_report_date(alerts: DataFrame) -> DataFrame:
    """Attach the UTC date of ``window_start``; a window crossing midnight counts on its start day."""
    return alerts.withColumn("report_date", utc_date(F.col("window_start")))


def _summary_aggs(distinct: Column) -> list[Column]:
    aggs = [F.count(F.lit(1)).cast("int").alias("total_alerts")]
    aggs += [F.count_if(F.col("severity") == F.lit(v)).cast("int").alias(k) for k, v in SEVERITY_COUNTS.items()]
    aggs.append(distinct.alias("unique_patients"))
    aggs += [F.count_if(F.col("arrhythmia_type") == F.lit(v)).cast("int").alias(k) for k, v in TYPE_COUNTS.items()]
    return aggs


def daily_alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day by severity and type, with exact distinct patients; days with alerts only."""
    return with_report_date(alerts).groupBy("report_date").agg(
        *_summary_aggs(F.count_distinct("patient_id").cast("int"))
    )


def daily_unique_patients_approx(alerts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per UTC day from a HyperLogLog++ sketch of bounded size.

    With ``rsd=0.01`` the estimate's standard error is 1 %, and small counts
    are counted almost exactly; the sketch is independent of row order and
    repeats.
    """
    return with_report_date(alerts).groupBy("report_date").agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("unique_patients_approx")
    )


def severe_alert_counts(alerts: DataFrame) -> DataFrame:
    """Critical plus High alerts per UTC day and patient."""
    return (
        with_report_date(alerts.where(F.col("severity").isin(*SEVERE)))
        .groupBy("report_date", "patient_id")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )


def top_patient(severe_counts: DataFrame) -> DataFrame:
    """Per day, the patient with the most severe alerts; ties go to the smallest id.

    A ``min(struct(-count, patient_id))`` aggregation rather than a window
    ranking: no day's patients ever have to sit in one sorted partition.
    """
    best = severe_counts.groupBy("report_date").agg(
        F.min(F.struct((-F.col("alert_count")).alias("neg"), F.col("patient_id"))).alias("_b")
    )
    return best.select(
        "report_date",
        F.col("_b.patient_id").alias("patient_id"),
        (-F.col("_b.neg")).cast("bigint").alias("alert_count"),
    )


def daily_report(
    alerts: DataFrame,
    summary_log: DataFrame,
    first_date: Column | None = None,
    last_date: Column | None = None,
    generated_at: Column | None = None,
) -> DataFrame:
    """One summary row per date in [first, last]; default range is the alerts' own span.

    Days without alerts give zeros and top patient 'None'. A date already in
    ``summary_log`` keeps its ``summary_id``; new dates take ids above every
    stored one, offset by their distance from the first date (unique, and no
    global numbering pass).
    """
    dated = with_report_date(alerts)
    # One aggregate row carries the alert span and the largest stored id.
    both = dated.select("report_date", F.lit(None).cast("bigint").alias("sid")).unionByName(
        summary_log.select(F.lit(None).cast("date").alias("report_date"), F.col("summary_id").alias("sid"))
    )
    bounds = both.agg(
        F.min("report_date").alias("lo"),
        F.max("report_date").alias("hi"),
        F.coalesce(F.max("sid"), F.lit(0)).alias("max_id"),
    )
    lo = first_date if first_date is not None else F.col("lo")
    hi = last_date if last_date is not None else F.col("hi")
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    spine = bounds.select(lo.alias("lo"), "max_id", F.explode(days).alias("report_date"))
    summary = daily_alert_summary(alerts)
    top = top_patient(severe_alert_counts(alerts))
    rows = (
        spine.join(summary, "report_date", "left")
        .join(top.select("report_date", F.col("patient_id").alias("top")), "report_date", "left")
        .join(summary_log.select("report_date", F.col("summary_id").alias("old_id")), "report_date", "left")
    )
    new_id = F.col("max_id") + F.lit(1) + F.datediff(F.col("report_date"), F.col("lo"))
    return rows.select(
        F.coalesce(F.col("old_id"), new_id).cast("bigint").alias("summary_id"),
        "report_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in SUMMARY_COUNT_COLUMNS],
        F.coalesce(F.col("top"), F.lit("None")).alias("top_patient"),
        (generated_at if generated_at is not None else F.current_timestamp()).alias("generated_at"),
    )


def summary_upsert(summary_log: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored summaries with the fresh dates replaced and every other date unchanged."""
    kept = summary_log.join(fresh.select("report_date"), "report_date", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


#: A day's patients are kept as a sketch of 2 to this power registers: estimates are within 2 % nearly always.
PATIENT_SKETCH = 14


def daily_patients(alerts: DataFrame) -> DataFrame:
    """For each date with alerts, a sketch of its patients that can be merged with those of other dates."""
    return with_report_date(alerts).groupBy("report_date").agg(F.hll_sketch_agg("patient_id", PATIENT_SKETCH).alias("patients"))


def active_patients(days: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """About how many different patients had alerts in the days up to each date, from ``daily_patients`` alone.

    Dates run from the first to the last with alerts. Each sketch goes to the dates
    that it counts for, so no alert is read.
    """
    last = days.agg(F.max("report_date")).scalar()
    counted = days.select("report_date", "patients", F.explode(F.array(*[F.lit(n) for n in spans])).alias("days"))
    until = F.least(F.expr("date_add(report_date, days - 1)"), last)
    spread = counted.select(F.explode(F.sequence("report_date", until)).alias("report_date"), "days", "patients")
    merged = spread.groupBy("report_date", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_approx"))
    first = days.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    every = first.select(F.explode(F.sequence("first", "last")).alias("report_date"), F.array(*[F.lit(n) for n in spans]).alias("spans"))
    every = every.select("report_date", F.explode("spans").alias("days"))
    return every.join(merged, ["report_date", "days"], "left").select("report_date", "days", F.coalesce("patients_approx", F.lit(0)).cast("long").alias("patients_approx"))
