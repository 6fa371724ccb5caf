"""Daily marts: one row per rider and local date.

A "session" is a local calendar date: two rides on one day merge and a ride over
midnight splits. Both marts are one hash aggregation each, with map-side partial
aggregation, keyed on (rider, date). A (rider, date) group is bounded by one day of
samples, so a rider holding a large share of all rows does not create a hot group.
Aggregate buffers stay fixed-width: min/max of the local timestamp are formatted
after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions import HR_ZONE_LIMITS, hr_zone, round_half_away, seconds_of_day, time_of_day

TRAINING_COLUMNS = (
    "date",
    "start_time",
    "end_time",
    "duration",
    "distance_km",
    "avg_speed_kmh",
    "avg_power",
    "avg_heart_rate",
    "avg_cadence",
    "max_heart_rate",
    "max_power",
    "max_cadence",
    "max_speed_kmh",
)


def zone_columns(n_zones: int) -> tuple[list[str], list[str]]:
    """Names of the band-count and band-share columns of the zone mart."""
    counts = [f"time_zone_{k}" for k in range(1, n_zones + 1)]
    shares = [f"percentage_time_zone_{k}" for k in range(1, n_zones + 1)]
    return counts, shares


def daily_training(augmented: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Training mart from enriched samples.

    Per (keys, date): first and last local time; duration in seconds between them as
    times of day; distance as the sum of m/s samples over 1000 (one sample a second),
    1 place; average and maximum of speed (1 place) and of power, heart rate and
    cadence (0 places). Averages skip nulls and include zeros; repeats count. Samples
    without a timestamp form one row with a null date per key.
    """
    agg = augmented.groupBy(*keys, "date").agg(
        F.min("local_timestamp").alias("_first"),
        F.max("local_timestamp").alias("_last"),
        F.sum("speed_ms").alias("_sum_speed_ms"),
        F.avg("speed_kmh").alias("_avg_speed_kmh"),
        F.avg("power").alias("_avg_power"),
        F.avg("heart_rate").alias("_avg_hr"),
        F.avg("cadence").alias("_avg_cadence"),
        F.max("heart_rate").alias("_max_hr"),
        F.max("power").alias("_max_power"),
        F.max("cadence").alias("_max_cadence"),
        F.max("speed_kmh").alias("_max_speed_kmh"),
    )
    return agg.select(
        *keys,
        "date",
        time_of_day("_first").alias("start_time"),
        time_of_day("_last").alias("end_time"),
        (seconds_of_day("_last") - seconds_of_day("_first")).cast("bigint").alias("duration"),
        round_half_away(F.col("_sum_speed_ms") / 1000, 1).alias("distance_km"),
        round_half_away("_avg_speed_kmh", 1).alias("avg_speed_kmh"),
        round_half_away("_avg_power", 0).alias("avg_power"),
        round_half_away("_avg_hr", 0).alias("avg_heart_rate"),
        round_half_away("_avg_cadence", 0).alias("avg_cadence"),
        round_half_away("_max_hr", 0).alias("max_heart_rate"),
        round_half_away("_max_power", 0).alias("max_power"),
        round_half_away("_max_cadence", 0).alias("max_cadence"),
        round_half_away("_max_speed_kmh", 1).alias("max_speed_kmh"),
    )


def daily_zones(intensity: DataFrame, keys: tuple[str, ...] = ("rider_id",),
                limits: tuple[float, ...] = HR_ZONE_LIMITS) -> DataFrame:
    """Zone mart from ``hr_intensity`` rows.

    Per (keys, date): samples in each band (0 when unvisited) and each band's share of
    the day's samples as an unrounded 0-1 fraction. Days without heart rate have no row.
    """
    n_zones = len(limits) + 1
    counts, shares = zone_columns(n_zones)
    band = hr_zone("percent_of_max_hr", limits)
    agg = intensity.groupBy(*keys, "date").agg(
        *[F.count_if(band == k).alias(counts[k - 1]) for k in range(1, n_zones + 1)],
        F.count("date").alias("_n"),
    )
    return agg.select(
        *keys,
        "date",
        *counts,
        *[(F.col(c) / F.col("_n")).alias(s) for c, s in zip(counts, shares)],
    )


def daily_rollup(augmented: DataFrame, birth_year=None, keys: tuple[str, ...] = ("rider_id",),
                 limits: tuple[float, ...] = HR_ZONE_LIMITS) -> DataFrame:
    """One aggregation per (keys, date) carrying everything the marts and period reports need.

    Besides the training figures it keeps per-day sums, counts and maxima of the sensors
    and the heart-rate band counts, so the training mart, the zone mart and sample-level
    period figures all derive from a single shuffle of the samples. Sums of integer
    sensors are exact; sums of speeds are reassociated per day, which changes a mean by
    at most a few units in the last place.
    """
    from ridewire.functions import DEFAULT_BIRTH_YEAR, age_max_heart_rate, percent_of_max

    birth = DEFAULT_BIRTH_YEAR if birth_year is None else birth_year
    with_hr = F.col("heart_rate").isNotNull() & F.col("date").isNotNull()
    band = hr_zone(percent_of_max("heart_rate", age_max_heart_rate("date", birth)), limits)
    n_zones = len(limits) + 1
    return augmented.groupBy(*keys, "date").agg(
        F.min("local_timestamp").alias("_first"),
        F.max("local_timestamp").alias("_last"),
        F.sum("speed_ms").alias("_sum_speed_ms"),
        F.sum("speed_kmh").alias("_sum_speed_kmh"),
        F.count("speed_kmh").alias("_n_speed"),
        F.sum("power").alias("_sum_power"),
        F.count("power").alias("_n_power"),
        F.sum("heart_rate").alias("_sum_hr"),
        F.count("heart_rate").alias("_n_hr"),
        F.sum("cadence").alias("_sum_cadence"),
        F.count("cadence").alias("_n_cadence"),
        F.max("heart_rate").alias("_max_hr"),
        F.max("power").alias("_max_power"),
        F.max("cadence").alias("_max_cadence"),
        F.max("speed_kmh").alias("_max_speed_kmh"),
        *[F.count_if(with_hr & (band == k)).alias(f"_z{k}") for k in range(1, n_zones + 1)],
        F.count_if(with_hr).alias("_n_zone"),
    )


def _mean(total: str, count: str) -> F.Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def training_from_rollup(rollup: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """The training mart from ``daily_rollup``; equal to ``daily_training``."""
    return rollup.select(
        *keys,
        "date",
        time_of_day("_first").alias("start_time"),
        time_of_day("_last").alias("end_time"),
        (seconds_of_day("_last") - seconds_of_day("_first")).cast("bigint").alias("duration"),
        round_half_away(F.col("_sum_speed_ms") / 1000, 1).alias("distance_km"),
        round_half_away(_mean("_sum_speed_kmh", "_n_speed"), 1).alias("avg_speed_kmh"),
        round_half_away(_mean("_sum_power", "_n_power"), 0).alias("avg_power"),
        round_half_away(_mean("_sum_hr", "_n_hr"), 0).alias("avg_heart_rate"),
        round_half_away(_mean("_sum_cadence", "_n_cadence"), 0).alias("avg_cadence"),
        round_half_away("_max_hr", 0).alias("max_heart_rate"),
        round_half_away("_max_power", 0).alias("max_power"),
        round_half_away("_max_cadence", 0).alias("max_cadence"),
        round_half_away("_max_speed_kmh", 1).alias("max_speed_kmh"),
    )


def zones_from_rollup(rollup: DataFrame, keys: tuple[str, ...] = ("rider_id",), n_zones: int = 5) -> DataFrame:
    """The zone mart from ``daily_rollup``; equal to ``daily_zones``."""
    counts, shares = zone_columns(n_zones)
    # _n_zone counts samples with heart rate and a date, so it also excludes null dates.
    kept = rollup.where(F.col("_n_zone") > 0)
    return kept.select(
        *keys,
        "date",
        *[F.col(f"_z{k}").alias(counts[k - 1]) for k in range(1, n_zones + 1)],
        *[(F.col(f"_z{k}") / F.col("_n_zone")).alias(shares[k - 1]) for k in range(1, n_zones + 1)],
    )
