"""Daily time in power zones relative to each rider's functional threshold power (FTP).

Zones follow the common seven-level scheme of percentages of FTP; a rider without an
FTP in the profile gets no power zones (null counts), but still the heart-rate zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.operators import enrich, marts

# Upper limits of power zones 1 to 6 as fractions of FTP; zone 7 is above the last.
POWER_ZONE_LIMITS = (0.55, 0.75, 0.90, 1.05, 1.20, 1.50)


def power_zone(fraction: F.Column, limits: tuple[float, ...] = POWER_ZONE_LIMITS) -> F.Column:
    """Zone 1..len(limits)+1 of power as a fraction of FTP; a zone's upper limit belongs to it."""
    expr = F.when(fraction <= limits[0], F.lit(1))
    for k, limit in enumerate(limits[1:], start=2):
        expr = expr.when(fraction <= limit, F.lit(k))
    return expr.when(fraction.isNotNull(), F.lit(len(limits) + 1))


def daily_power_zones(augmented: DataFrame, riders: DataFrame,
                      limits: tuple[float, ...] = POWER_ZONE_LIMITS) -> DataFrame:
    """Per (rider, date) with power samples: seconds in each power zone and the rider's FTP."""
    ftp = riders.select("rider_id", F.col("ftp_watts").alias("ftp")).where(F.col("ftp") > 0).dropDuplicates(
        ["rider_id"]
    )
    measured = augmented.where(F.col("power").isNotNull() & F.col("date").isNotNull())
    # One row per rider, date and power value, so that a busy rider has few rows to join.
    seconds = measured.groupBy("rider_id", "date", "power").agg(F.count(F.lit(1)).alias("seconds"))
    joined = enrich.join_riders(seconds, ftp)
    zone = power_zone(F.try_divide(F.col("power").cast("double"), F.col("ftp").cast("double")), limits)
    n = len(limits) + 1
    return joined.groupBy("rider_id", "date").agg(
        F.max("ftp").alias("ftp_watts"),
        *[
            F.when(F.max("ftp").isNotNull(), F.coalesce(F.sum(F.when(zone == k, F.col("seconds"))), F.lit(0))).alias(f"power_zone_{k}")
            for k in range(1, n + 1)
        ],
    )


def daily_power_and_hr_zones(augmented: DataFrame, riders: DataFrame) -> DataFrame:
    """Power-zone seconds beside heart-rate zone seconds for each rider-day with either."""
    pz = daily_power_zones(augmented, riders)
    hz = marts.daily_zones(enrich.hr_intensity(augmented))
    hr_counts, _ = marts.zone_columns(5)
    hz = hz.select("rider_id", "date", *[F.col(c).alias(f"hr_{c}") for c in hr_counts])
    return pz.join(hz, ["rider_id", "date"], "full_outer")
