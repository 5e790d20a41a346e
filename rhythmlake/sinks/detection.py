"""Storage of batch detection: audit, alert and rejected rows of repeatable runs.

A run writes into folders of its own and counts once its last write is done: a
row for each patient it covered in ``runs``. Readers take every patient's latest
run of an input, and none from before the last run over the whole input. So a
rerun replaces all it wrote before, also where it finds no alert or no patient any
more; other patients and inputs keep their rows, and a run that
fails half-way changes nothing. Nothing is deleted: folders of runs that no
reader takes any more may be removed when no job reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rhythmlake.functions.scalar import utc_date
from rhythmlake.operators.alerts import alert_rows, split_by_contract
from rhythmlake.schemas import ALERT_COLUMNS, ALERT_LOG_SCHEMA, WINDOW_LOG_SCHEMA

_ALERTS = [ALERT_LOG_SCHEMA[c] for c in ALERT_COLUMNS]
SCHEMAS = {
    "audit": WINDOW_LOG_SCHEMA,
    "alerts": T.StructType(_ALERTS),
    "rejected_alerts": T.StructType([*_ALERTS, T.StructField("reject_reason", T.StringType())]),
}

RUNS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("whole", T.BooleanType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)


def store_detection(classified: DataFrame, folder: str, source: str, whole: bool = False) -> DataFrame:
    """Store classified windows and their alerts as the latest run over the input named ``source``.

    A run over the ``whole`` input also replaces patients that it doesn't find any more.

    The windows are computed once, for the audit table; alerts derive from its
    stored rows, so both carry the same ``processing_ts``. Returns those rows.
    """
    spark = classified.sparkSession
    run = f"run-{uuid.uuid4().hex}"

    def write(rows: DataFrame, table: str) -> None:
        day = utc_date(F.col("window_start")).alias("window_date")
        rows.select("*", day).write.partitionBy("window_date").parquet(f"{folder}/{table}/run={run}")

    write(classified, "audit")
    audit = spark.read.schema(WINDOW_LOG_SCHEMA).parquet(f"{folder}/audit/run={run}").select(*WINDOW_LOG_SCHEMA.names)
    valid, rejected = split_by_contract(alert_rows(audit))
    write(valid, "alerts")
    write(rejected, "rejected_alerts")
    covered = audit.select("patient_id")
    if whole:
        # So that a run which finds nothing counts as well.
        covered = covered.union(spark.createDataFrame([(None,)], "patient_id string"))
    values = [F.lit(source).alias("source"), "patient_id", F.lit(run).alias("run"), F.lit(whole).alias("whole")]
    covered.distinct().select(*values, F.current_timestamp().alias("stored_at")).write.mode("append").parquet(f"{folder}/runs")
    return audit


def read_detection(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Current rows of ``audit``, ``alerts`` or ``rejected_alerts``, with the ``source`` they come from."""
    schema = SCHEMAS[table]
    partitions = [T.StructField("run", T.StringType()), T.StructField("window_date", T.DateType())]
    rows = spark.read.schema(T.StructType([*schema.fields, *partitions])).parquet(f"{folder}/{table}").alias("rows")
    runs = spark.read.schema(RUNS).parquet(f"{folder}/runs")
    newest = F.max(F.struct("stored_at", "run"))
    complete = runs.where("whole").groupBy("source").agg(newest.alias("complete"))
    latest = runs.groupBy("source", "patient_id").agg(newest.alias("last")).join(complete, "source", "left")
    latest = latest.where("complete is null or last >= complete").alias("latest")
    same = (F.col("rows.run") == F.col("latest.last.run")) & F.col("rows.patient_id").eqNullSafe(F.col("latest.patient_id"))
    return rows.join(latest, same).select("latest.source", *[f"rows.{c}" for c in schema.names], "rows.window_date")
