"""Single rides: told apart by pauses instead of dates, whatever the device's recording interval.

A rider's samples of one second count as one, so repeated samples and copies of files change
nothing. Each day of a rider is a group of its own that also sees the samples within one
pause of midnight, so a rider with very many samples spreads over many tasks. Rides that run
over midnight are joined afterwards, from a few rows for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import N_ZONES, age_max_heart_rate, hr_zone, local_date, percent_of_max, speed_fallback, to_local_timestamp
from ridewire.sources.tables import deal_rows

DAY_SECONDS = 86_400
# A rider's next sample after a longer pause belongs to a new ride.
PAUSE_SECONDS = 1800
# The longest time one sample stands for; after a longer gap the device was paused.
SPARSE_SECONDS = 10

# Power is smoothed over this many seconds before its fourth power is averaged.
SMOOTHING_SECONDS = 30
# Without a threshold in the profile, it is this share of the best mean power over this time.
THRESHOLD_SECONDS, THRESHOLD_SHARE = 1200, 0.95

SENSORS = ("speed", "power", "heart_rate", "cadence")


def _day_of(second: Column | str) -> Column:
    return F.floor((F.col(second) if isinstance(second, str) else second) / DAY_SECONDS)


def _with_neighbours(rows: DataFrame, before: int, after: int) -> DataFrame:
    """Rows by day, those of the last ``after`` seconds also in the next day and of the first ``before`` in the previous one."""
    day, in_day = _day_of("second"), F.pmod("second", F.lit(DAY_SECONDS))
    days = F.array(day, F.when(in_day < before, day - 1), F.when(in_day >= DAY_SECONDS - after, day + 1))
    return deal_rows(rows.withColumn("day", F.explode(F.array_compact(days))), "rider_id", "day")


def ride_seconds(samples: DataFrame) -> DataFrame:
    """One row for each rider and second with a sample: the highest value of each sensor and the row's place in its ride.

    ``weight`` is the number of seconds the row stands for, ``until`` the second of the ride's
    next row (or the one after this row, if it is the last), and ``started`` the ride's first
    second, null if that lies in an earlier day. Samples without a timestamp are left out.
    """
    known = samples.where("timestamp is not null").select(
        "rider_id", F.unix_seconds("timestamp").alias("second"), speed_fallback().alias("speed"), "power", "heart_rate", "cadence"
    )
    dealt = _with_neighbours(known, PAUSE_SECONDS, PAUSE_SECONDS)
    merged = dealt.groupBy("rider_id", "day", "second").agg(*[F.max(name).alias(name) for name in SENSORS])
    day = Window.partitionBy("rider_id", "day").orderBy("second")
    own = _day_of("second") == F.col("day")
    pause, gap = F.col("second") - F.lag("second").over(day), F.lead("second").over(day) - F.col("second")
    placed = merged.select("*", gap.alias("gap"), F.when(own & (F.coalesce(pause, F.lit(PAUSE_SECONDS + 1)) > PAUSE_SECONDS), F.col("second")).alias("first"))
    return placed.select(
        "rider_id", "day", "second", *SENSORS,
        F.when(F.col("gap") <= SPARSE_SECONDS, F.col("gap")).otherwise(1).alias("weight"),
        (F.col("second") + F.when(F.col("gap") <= PAUSE_SECONDS, F.col("gap")).otherwise(1)).alias("until"),
        F.max("first").over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("started"),
    ).where(own)


def ride_parts(samples: DataFrame) -> DataFrame:
    """Sums and maxima for each part of a ride that lies within one day; ``started`` as in ``ride_seconds``."""
    date = local_date(to_local_timestamp(F.timestamp_seconds("second")))
    zone = hr_zone(percent_of_max("heart_rate", age_max_heart_rate(date)))
    rows = ride_seconds(samples).withColumn("zone", zone)
    return rows.groupBy("rider_id", "day", "started").agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.sum("weight").alias("recorded"),
        *[F.sum(F.col("weight") * F.col(name)).alias(f"{name}_sum") for name in SENSORS],
        *[F.sum(F.when(F.col(name).isNotNull(), F.col("weight"))).alias(f"{name}_weight") for name in SENSORS],
        *[F.max(name).alias(f"{name}_max") for name in SENSORS],
        *[F.sum(F.when(F.col("zone") == k, F.col("weight")).otherwise(0)).alias(f"time_zone_{k}") for k in range(1, N_ZONES + 1)],
    )


def _carried_start() -> Column:
    """The start of the ride that is under way as a rider's day begins, over rows with ``day`` and ``started``."""
    return F.max("started").over(Window.partitionBy("rider_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1))


def rides_from_parts(parts: DataFrame) -> DataFrame:
    """One row for each ride from the parts of all of a rider's days; see ``ride_table``."""
    joined = parts.withColumn("start", F.coalesce("started", _carried_start()))

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_weight"))

    return joined.groupBy("rider_id", "start").agg(
        F.timestamp_seconds(F.min("first")).alias("start_timestamp"),
        F.timestamp_seconds(F.max("last")).alias("end_timestamp"),
        F.sum("recorded").alias("recorded_seconds"),
        (F.sum("speed_sum") / 1000).alias("distance_km"),
        (mean("speed") * 3.6).alias("avg_speed_kmh"),
        *[mean(name).alias(f"avg_{name}") for name in SENSORS[1:]],
        (F.max("speed_max") * 3.6).alias("max_speed_kmh"),
        *[F.max(f"{name}_max").alias(f"max_{name}") for name in SENSORS[1:]],
        *[F.sum(f"time_zone_{k}").alias(f"time_zone_{k}") for k in range(1, N_ZONES + 1)],
    ).drop("start")


def ride_table(samples: DataFrame) -> DataFrame:
    """One row for each ride, with its times, distance, means, maxima and seconds in each heart-rate zone.

    A ride ends with a pause of over half an hour, not at midnight. Each sample counts for
    the seconds up to the next one, or for one second before a pause of over ten. A sensor
    without values gives null, and no time in any zone. Nothing is rounded.
    """
    return rides_from_parts(ride_parts(samples))


def ride_training_stress(samples: DataFrame, riders: DataFrame) -> DataFrame:
    """How hard each ride of ``ride_table`` was for its rider.

    ``normalized_power`` is the fourth root of the mean fourth power of all means over 30
    seconds, with 0 W in pauses. ``intensity`` is its share of the rider's threshold power:
    the profile's, or 95 % of the best mean over 20 minutes of any ride. An hour at the
    threshold gives a ``stress`` of 100. Figures that can't be told are null.
    """
    seconds = ride_seconds(samples)
    starts = seconds.groupBy("rider_id", "day").agg(F.max("started").alias("started"))
    carried = starts.select(F.col("rider_id").alias("of_rider"), F.col("day").alias("of_day"), _carried_start().alias("carried"))
    # A rider without an id has rides too, so ids are compared null-safe.
    same_day = F.col("rider_id").eqNullSafe(F.col("of_rider")) & (F.col("day") == F.col("of_day"))
    placed = seconds.join(carried, same_day, "left").select(
        "rider_id", F.coalesce("started", "carried").alias("start"), "second", "weight", "until", "power"
    )

    # Seconds in a pause matter only while the smoothing reaches back to a sample, or as the end of the first long window.
    smoothed = F.least(F.col("second") + F.col("weight") + SMOOTHING_SECONDS - 1, F.col("until")) - 1
    first_end = F.col("start") + THRESHOLD_SECONDS - 1
    extra = F.when((first_end > smoothed) & (first_end < F.col("until")), F.array(first_end)).otherwise(F.array().cast("array<bigint>"))
    each = placed.select(
        "rider_id", "start", F.explode(F.concat(F.sequence("second", smoothed), extra)).alias("at"), "second", "weight", "power"
    )
    watts = F.when(F.col("at") < F.col("second") + F.col("weight"), F.coalesce("power", F.lit(0))).otherwise(0)
    by_second = each.select("rider_id", "start", F.col("at").alias("second"), watts.alias("watts"), F.col("power").isNotNull().alias("measured"))
    ride = Window.partitionBy("rider_id", "day", "start").orderBy("second")

    def sum_until(seconds_ago: int) -> Column:
        return F.coalesce(F.sum("watts").over(ride.rangeBetween(Window.unboundedPreceding, -seconds_ago)), F.lit(0))

    running = _with_neighbours(by_second, 0, THRESHOLD_SECONDS - 1).select(
        "*", *[(sum_until(0) - sum_until(n)).alias(f"_{n}") for n in (SMOOTHING_SECONDS, THRESHOLD_SECONDS)]
    )
    into = F.col("second") - F.col("start") + 1
    smooth = F.when(into >= SMOOTHING_SECONDS, F.pow(F.col(f"_{SMOOTHING_SECONDS}") / SMOOTHING_SECONDS, F.lit(4)))
    rides = running.where(_day_of("second") == F.col("day")).groupBy("rider_id", "start").agg(
        F.max(into).alias("seconds"),
        F.sum(smooth).alias("fourth_powers"),
        F.max("measured").alias("measured"),
        (F.max(F.when(into >= THRESHOLD_SECONDS, F.col(f"_{THRESHOLD_SECONDS}"))) / THRESHOLD_SECONDS).alias("best"),
    )
    mean = F.try_divide(F.col("fourth_powers"), F.col("seconds") - SMOOTHING_SECONDS + 1)
    own = rides.select(
        "rider_id", "start", "seconds", F.when(F.col("measured"), F.pow(mean, F.lit(0.25))).alias("normalized_power"),
        (F.max("best").over(Window.partitionBy("rider_id")) * THRESHOLD_SHARE).alias("estimate"),
    )
    profiles = riders.where("ftp_watts > 0").groupBy("rider_id").agg(F.max("ftp_watts").cast("double").alias("ftp"))
    threshold = F.coalesce("ftp", F.nullif("estimate", F.lit(0.0)))
    rated = own.join(profiles, "rider_id", "left").withColumn("threshold_power", threshold)
    intensity = F.col("normalized_power") / F.col("threshold_power")
    return rated.withColumn("intensity", intensity).select(
        "rider_id", F.timestamp_seconds("start").alias("start_timestamp"), "normalized_power", "threshold_power", "intensity",
        (100 * F.col("intensity") * F.col("intensity") * F.col("seconds") / 3600).alias("stress"),
    )
