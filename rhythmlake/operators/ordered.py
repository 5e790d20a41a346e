"""Order within long sequences, without sorting any of them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, position: str, carry: Sequence[str] = (), chunk: int = 200_000) -> DataFrame:
    """Add ``previous``: position and ``carry`` columns of the row before, by position within ``key``; null for the first.

    Positions are whole numbers, unique within a key that isn't null. Each chunk of
    positions is sorted for itself. A chunk's first row gets the last one of the
    chunk before, from a table of one row a chunk.
    """
    row = F.struct(position, *carry)
    rows = rows.withColumn("_chunk", F.floor(F.col(position) / chunk))
    lasts = rows.groupBy(key, "_chunk").agg(F.max(row).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))
    lasts = lasts.select(key, "_chunk", before.alias("_before"))
    within = F.lag(row).over(Window.partitionBy(key, "_chunk").orderBy(position))
    joined = rows.withColumn("_within", within).join(lasts, [key, "_chunk"], "left")
    return joined.withColumn("previous", F.coalesce("_within", "_before")).drop("_chunk", "_within", "_before")
