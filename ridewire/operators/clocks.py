"""Samples recorded before the device's clock was set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.sources.tables import RAW_SAMPLE_COLUMNS

# FIT timestamps below 0x10000000 are seconds since the device was switched on, not since 1989-12-31.
FIRST_TRUE_MICROS = (631_065_600 + 0x10000000) * 1_000_000


def clock_shifts(samples: DataFrame) -> DataFrame:
    """(rider_id, file_name, shift) for each file with samples from before its clock was set.

    ``shift`` is the number of microseconds that moves the latest of them to one second before
    the file's first true time; null if the file has no true time, so it can't be repaired.
    """
    micros = F.unix_micros("timestamp")
    unset = F.max(F.when(micros < FIRST_TRUE_MICROS, micros)).alias("unset")
    known = F.min(F.when(micros >= FIRST_TRUE_MICROS, micros)).alias("known")
    files = samples.groupBy("rider_id", "file_name").agg(unset, known).where("unset is not null")
    return files.select("rider_id", "file_name", (F.col("known") - 1_000_000 - F.col("unset")).alias("shift"))


def repair_device_clocks(samples: DataFrame, shifts: DataFrame) -> DataFrame:
    """All samples, those from before the clock was set moved by their file's shift of ``clock_shifts``.

    Only these samples are joined; all others pass through unchanged, those without a time too.
    """
    unset = F.coalesce(F.unix_micros("timestamp") < FIRST_TRUE_MICROS, F.lit(False))
    moved = F.timestamp_micros(F.unix_micros("timestamp") + F.coalesce("shift", F.lit(0)))
    repaired = samples.where(unset).join(shifts, ["rider_id", "file_name"], "left").withColumn("timestamp", moved)
    return samples.where(~unset).select(*RAW_SAMPLE_COLUMNS).unionByName(repaired.select(*RAW_SAMPLE_COLUMNS))
