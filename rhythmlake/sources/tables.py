"""Stored-table readers."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    """Location of a named table under a folder: a Parquet file or directory."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read a stored table's declared columns; a missing or unreadable one raises.

    Columns are selected by the declared schema so that downstream plans are
    stable whatever extra columns the store carries.
    """
    df = spark.read.format(fmt).options(**options).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    """As ``read_declared``, but a table that is missing or can't be read is empty.

    For live panels only: what a job builds on is read with ``read_if_written``.
    """
    try:
        return read_declared(spark, path, schema, fmt, **options)
    except (Py4JJavaError, PySparkException):
        return spark.createDataFrame([], schema)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """As ``read_declared``, but a table that nothing was written to yet is empty; one that can't be read raises."""
    try:
        return read_declared(spark, path, schema, fmt)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
