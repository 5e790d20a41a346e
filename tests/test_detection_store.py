"""Stored detection runs: reruns replace, other patients and inputs stay, empty input works."""
from rhythmlake.operators.features import window_features
from rhythmlake.plans import detection, recordings
from rhythmlake.schemas import BROKER_SCHEMA
from rhythmlake.sinks.detection import read_detection
from tests.conftest import data_dir


def test_empty_messages(spark, scratch):
    spark.createDataFrame([], BROKER_SCHEMA).write.parquet(f"{scratch}/in/messages.parquet")
    assert detection.batch_detection(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
    assert read_detection(spark, f"{scratch}/out", "audit").count() == 0


def test_recordings_share_the_store(spark, scratch):
    tables = data_dir("sf0.001")
    for _ in range(2):
        stored = recordings.archive_detection(spark, tables, out=scratch)
    later = recordings.archive_detection(spark, tables, "2026-06-01T00:00:00Z", scratch)
    assert stored.count() == later.count() > 0
    assert read_detection(spark, scratch, "audit").count() == 2 * stored.count()
    assert read_detection(spark, scratch, "alerts").count() == 2 * stored.where("requires_alert").count()
