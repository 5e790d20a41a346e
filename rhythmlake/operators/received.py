"""Recordings put together again from received messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhythmlake.operators.ordered import with_previous

SAMPLE_VALUES = ("event_time", "channel_0", "channel_1", "sampling_rate", "annotation")


def received_recordings(samples: DataFrame) -> DataFrame:
    """One row for each sample of a patient, as it arrived first, with its copies and the positions lost before it.

    ``samples`` are decoded messages with ``arrival``, a struct that orders them.
    Rows without a patient or position belong to no recording; ``unplaced_samples``
    counts them.
    """
    placed = samples.where("patient_id is not null and sample_index is not null")
    first = F.min_by(F.struct(*SAMPLE_VALUES), "arrival").alias("first")
    kept = placed.groupBy("patient_id", "sample_index").agg(first, F.count("*").alias("copies"))
    lost = F.coalesce(F.col("sample_index") - F.col("previous.sample_index") - 1, F.lit(0))
    return with_previous(kept, "patient_id", "sample_index").select(
        "patient_id",
        "sample_index",
        *[f"first.{c}" for c in SAMPLE_VALUES[:-1]],
        F.coalesce("first.annotation", F.lit("")).alias("annotation"),
        "copies",
        lost.alias("lost_before"),
    )


def unplaced_samples(samples: DataFrame) -> DataFrame:
    """How many decoded messages belong to no recording, by what they lack."""
    reason = F.when(F.col("patient_id").isNull(), "no_patient").when(F.col("sample_index").isNull(), "no_position")
    return samples.select(reason.alias("reason")).where("reason is not null").groupBy("reason").agg(F.count("*").alias("messages"))
