"""Session conventions shared by the jobs. Operators never create a session."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: report days and message times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; checkpoints go there too.

    Jobs that need scratch space or must cut lineage write there, never to a
    machine-local folder. Only a session that runs on one machine may leave it
    unset: it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="rhythmlake-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/rhythmlake/{job}/{uuid.uuid4().hex}"


def detection_dir(spark: SparkSession) -> str:
    """Where batch detection keeps its tables unless told otherwise: the same folder for every run."""
    return f"{shared_dir(spark)}/rhythmlake/detection"
