"""Sample enrichment: local wall-clock time, session date and unified speed.

``augment_records`` is a single narrow projection of the raw table, so it pipelines
inside the scan's whole-stage codegen and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.functions import (
    DEFAULT_BIRTH_YEAR,
    DEFAULT_TIME_ZONE,
    age_max_heart_rate,
    local_date,
    ms_to_kmh,
    percent_of_max,
    speed_fallback,
    time_of_day,
    to_local_timestamp,
)

AUGMENTED_COLUMNS = (
    "rider_id",
    "file_name",
    "local_timestamp",
    "date",
    "time",
    "heart_rate",
    "power",
    "cadence",
    "speed_ms",
    "speed_kmh",
)


def augment_records(samples: DataFrame, time_zone: Column | str = DEFAULT_TIME_ZONE,
                    keep: tuple[str, ...] = (), keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Raw samples to the enriched table, row for row; nothing is filtered.

    ``time_zone`` is an IANA name or a per-row string Column (see ``with_rider_profile``).
    The raw instant and both raw speeds are replaced by local time and ``speed_ms``/``speed_kmh``.
    Columns named in ``keep`` are carried along at the end. ``keys`` are the columns
    that identify a rider; with ``keys=()`` the table describes one rider and needs no
    rider column.
    """
    local = to_local_timestamp("timestamp", time_zone)
    speed_ms = speed_fallback("speed", "enhanced_speed")
    return samples.select(
        *keys,
        "file_name",
        local.alias("local_timestamp"),
        local_date(local).alias("date"),
        time_of_day(local).alias("time"),
        "heart_rate",
        "power",
        "cadence",
        speed_ms.alias("speed_ms"),
        ms_to_kmh(speed_ms).alias("speed_kmh"),
        *keep,
    )


# Tasks over which the samples of one rider are spread when riders are joined by a shuffle.
RIDER_SALTS = 32


def join_riders(samples: DataFrame, riders: DataFrame) -> DataFrame:
    """Left join of samples with one short row per rider.

    Each rider's row is repeated for every salt, and a sample takes the salt of its values, so
    a rider with a large share of all samples is spread over many tasks.
    """
    salt = F.pmod(F.xxhash64(*[c for c in samples.columns if c != "rider_id"]), F.lit(RIDER_SALTS)).cast("int")
    repeated = riders.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(RIDER_SALTS - 1))))
    return samples.withColumn("_salt", salt).join(repeated, ["rider_id", "_salt"], "left").drop("_salt")


def with_rider_profile(samples: DataFrame, riders: DataFrame, default_time_zone: str = DEFAULT_TIME_ZONE,
                       default_birth_year: int = DEFAULT_BIRTH_YEAR) -> DataFrame:
    """Attach each rider's ``profile_time_zone`` and ``profile_birth_year``, with defaults for
    riders missing from the profile table or with null fields.

    The profile side is reduced to three columns first, and joined by ``join_riders``.
    """
    profile = riders.select(
        "rider_id",
        F.col("time_zone").alias("_tz"),
        F.year("birth_date").alias("_birth"),
    ).dropDuplicates(["rider_id"])
    joined = join_riders(samples, profile)
    return joined.withColumn("profile_time_zone", F.coalesce("_tz", F.lit(default_time_zone))).withColumn(
        "profile_birth_year", F.coalesce("_birth", F.lit(default_birth_year))
    ).drop("_tz", "_birth")


def hr_intensity(augmented: DataFrame, birth_year: Column | int = DEFAULT_BIRTH_YEAR,
                 keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Each heart-rate sample with a date as a fraction of the age-predicted maximum.

    Rows with a null heart rate or date are dropped; repeats are kept. The fraction may exceed 1.
    """
    kept = augmented.where(F.col("heart_rate").isNotNull() & F.col("date").isNotNull())
    max_hr = age_max_heart_rate("date", birth_year)
    return kept.select(*keys, "date", percent_of_max("heart_rate", max_hr).alias("percent_of_max_hr"))
