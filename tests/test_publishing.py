"""Published messages: kept whole, counted, and sent in sample order."""

from pyspark.sql import functions as F

from rhythmlake.operators.recordings import in_patient_order, record_messages


def messages(spark, n):
    # Made-up samples of two patients, latest first.
    samples = spark.range(2 * n).select(
        F.concat(F.lit("P"), F.col("id") % 2).alias("patient_id"),
        (F.lit(n - 1) - F.floor(F.col("id") / 2)).alias("sample_index"),
        F.lit(0.5).alias("channel_0"),
        F.lit(-0.5).alias("channel_1"),
        F.lit(360).alias("sampling_rate"),
        F.lit("N").alias("annotation"),
        F.lit("Normal beat").alias("annotation_label"),
        F.lit(False).alias("is_arrhythmia"),
    )
    return record_messages(samples, F.lit("2026-05-04T00:00:00Z").cast("timestamp"))


def test_encoded_messages_are_not_shuffled(spark):
    made = messages(spark, 50)
    ordered = in_patient_order(made, 3)
    moved = ordered._jdf.queryExecution().optimizedPlan().children().apply(0).schema().simpleString()
    assert "sample_index" in moved and "value" not in moved
    assert ordered.schema == made.schema
    assert ordered.collect() == made.orderBy("patient_id", "sample_index").collect()
