"""Join a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES = 200_000, 64_000_000


def broadcast_if_small(table: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it is small; else Spark shuffles it.

    The size has to be counted, as Spark has no estimate of checkpointed tables. Few rows are
    small if they are short; where they hold lists or texts, ``row_bytes`` tells their size.
    """
    sizes = table.select((F.lit(0) if row_bytes is None else row_bytes).cast("long").alias("bytes")).limit(MAX_BROADCAST_ROWS + 1)
    rows, size = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS and size <= MAX_BROADCAST_BYTES else table
