"""Samples that were loaded more than once, counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.sources.tables import RAW_SAMPLE_COLUMNS


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """One row for each set of samples equal in all columns but the file name, nulls equal to nulls.

    It has the smallest file name of the set, by the bytes of its UTF-8 text. So a ride
    that was loaded twice, or again under another name, counts once. Samples without a
    timestamp can't be told apart and all stay; they aren't shuffled.
    """
    values = [name for name in RAW_SAMPLE_COLUMNS if name != "file_name"]
    merged = samples.where("timestamp is not null").groupBy(*values).agg(F.min("file_name").alias("file_name"))
    return merged.select(*RAW_SAMPLE_COLUMNS).unionByName(samples.where("timestamp is null").select(*RAW_SAMPLE_COLUMNS))
