"""Period and day reports over the enriched samples and the daily marts.

Every report is per rider (``keys``). Period reports take ``year`` (an int, or None
for all years); day reports take ``day`` (a ``datetime.date``). Filters on a year or a
day are written as date ranges, which Catalyst pushes below the aggregations; when a
report starts from raw samples, ``samples_for_period``/``samples_for_day`` also add an
instant range on the raw timestamp so the Parquet scan can skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions import N_ZONES, instant_prefilter, mean_half_away, round_half_away, year_bounds
from ridewire.operators.marts import zone_columns

ALL_YEARS_LABEL = "All Years"

PERFORMANCE_COLUMNS = (
    "max_heart_rate",
    "avg_heart_rate",
    "max_cadence",
    "avg_cadence",
    "max_power",
    "avg_power",
    "max_speed",
    "avg_speed",
)

TRAINING_TOTAL_COLUMNS = ("total_sessions", "total_distance_km", "avg_distance_km", "avg_duration_seconds")


# ---------------------------------------------------------------------------
# Period and day selection
# ---------------------------------------------------------------------------


def filter_year(df: DataFrame, year: int | None, date_col: str = "date") -> DataFrame:
    """Rows whose local date falls in ``year``; all rows (null dates included) when ``year`` is None.

    A closed date range gives the same rows as ``year(date) = year`` but, unlike it,
    can be pushed into a Parquet scan and prunes ``date`` partitions.
    """
    if year is None:
        return df
    first, last = year_bounds(year)
    return df.where(F.col(date_col).between(F.lit(first), F.lit(last)))


def filter_date(df: DataFrame, day: dt.date, date_col: str = "date") -> DataFrame:
    """Rows of one local date; null dates never match."""
    return df.where(F.col(date_col) == F.lit(day))


def samples_for_period(raw: DataFrame, year: int | None) -> DataFrame:
    """Raw samples that can fall in ``year`` in any time zone: a pushdown-only superset filter."""
    if year is None:
        return raw
    first, last = year_bounds(year)
    return raw.where(instant_prefilter("timestamp", first, last))


def samples_for_day(raw: DataFrame, day: dt.date) -> DataFrame:
    """Raw samples that can fall on local ``day`` in any time zone: a pushdown-only superset filter."""
    return raw.where(instant_prefilter("timestamp", day, day))


def _with_every_rider(riders: DataFrame | None, per_rider: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Give every rider a row, null figures where the period is empty.

    Without keys the aggregation is global, which already yields exactly one row.
    """
    if not keys:
        return per_rider
    return riders.join(per_rider, list(keys), "left")


def riders_of(training: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Every key present in the samples, taken from the training mart.

    The mart has a row for every (rider, date) including null dates, so it lists every
    rider at a fraction of the cost of a distinct over the samples.
    """
    return training.select(*keys).distinct()


# ---------------------------------------------------------------------------
# Selectors
# ---------------------------------------------------------------------------


def available_years(augmented: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Distinct (keys, year) with training, each rider's years newest first."""
    years = augmented.where(F.col("date").isNotNull()).select(*keys, F.year("date").alias("year")).distinct()
    return years.orderBy(*[F.col(k).asc() for k in keys], F.col("year").desc())


def available_dates(augmented: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Distinct (keys, date) with training, each rider's dates newest first."""
    dates = augmented.where(F.col("date").isNotNull()).select(*keys, "date").distinct()
    return dates.orderBy(*[F.col(k).asc() for k in keys], F.col("date").desc())


def latest_session(augmented: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Each rider's most recent local date: the default day of the day page."""
    return augmented.where(F.col("date").isNotNull()).groupBy(*keys).agg(F.max("date").alias("date"))


def year_options(augmented: DataFrame, riders: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Selector labels: position 0 ``All Years``, then each training year as text, newest first.

    Positions come from a rank within each rider's distinct years, a group of at most a
    few dozen rows however many samples the rider has.
    """
    from pyspark.sql import Window

    years = augmented.where(F.col("date").isNotNull()).select(*keys, F.year("date").alias("year")).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("year").desc())
    ranked = years.select(
        *keys, F.row_number().over(w).cast("int").alias("position"), F.col("year").cast("string").alias("label")
    )
    if not keys:
        riders = augmented.sparkSession.range(1)
    first = riders.select(*keys, F.lit(0).cast("int").alias("position"), F.lit(ALL_YEARS_LABEL).alias("label"))
    return first.unionByName(ranked)


def sessions_newest_first(training: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """The training mart as displayed: each rider's sessions newest first, null dates last."""
    return training.orderBy(*[F.col(k).asc() for k in keys], F.col("date").desc_nulls_last())


# ---------------------------------------------------------------------------
# Period reports
# ---------------------------------------------------------------------------


def training_totals(training: DataFrame, riders: DataFrame, year: int | None,
                    keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Sessions, total and mean distance and mean duration over a period of the training mart.

    Distances are the stored daily values, already rounded; they are added as decimals
    so the total does not depend on the order of addition. Every rider in ``riders``
    gets a row; an empty period gives 0 sessions and nulls.
    """
    period = filter_year(training, year)
    dist = F.col("distance_km").cast("decimal(20,1)")
    agg = period.groupBy(*keys).agg(
        F.count("date").alias("_sessions"),
        F.sum(dist).alias("_dist"),
        F.count("distance_km").alias("_n_dist"),
        F.avg("duration").alias("avg_duration_seconds"),
    )
    totals = agg.select(
        *keys,
        "_sessions",
        round_half_away(F.col("_dist").cast("double"), 2).alias("total_distance_km"),
        mean_half_away("_dist", "_n_dist", 2).alias("avg_distance_km"),
        "avg_duration_seconds",
    )
    out = _with_every_rider(riders, totals, keys)
    return out.select(
        *keys,
        F.coalesce("_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
        "total_distance_km",
        "avg_distance_km",
        "avg_duration_seconds",
    )


def _performance_aggs() -> list:
    return [
        F.max("heart_rate").alias("_max_hr"),
        F.avg("heart_rate").alias("_avg_hr"),
        F.max("cadence").alias("_max_cad"),
        F.avg("cadence").alias("_avg_cad"),
        F.max("power").alias("_max_pw"),
        F.avg("power").alias("_avg_pw"),
        F.max("speed_kmh").alias("_max_sp"),
        F.avg("speed_kmh").alias("_avg_sp"),
    ]


def _performance_rounding() -> list:
    return [
        round_half_away("_max_hr", 0).alias("max_heart_rate"),
        round_half_away("_avg_hr", 0).alias("avg_heart_rate"),
        round_half_away("_max_cad", 0).alias("max_cadence"),
        round_half_away("_avg_cad", 0).alias("avg_cadence"),
        round_half_away("_max_pw", 0).alias("max_power"),
        round_half_away("_avg_pw", 0).alias("avg_power"),
        round_half_away("_max_sp", 1).alias("max_speed"),
        round_half_away("_avg_sp", 1).alias("avg_speed"),
    ]


def performance_totals(augmented: DataFrame, riders: DataFrame, year: int | None,
                       keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Maxima and sample means of heart rate, cadence, power (0 places) and speed (1 place).

    Over samples, not daily values. The per-rider aggregation combines map-side, so a
    rider holding a large share of the samples still sends one partial row per task.
    """
    agg = filter_year(augmented, year).groupBy(*keys).agg(*_performance_aggs())
    per_rider = agg.select(*keys, *_performance_rounding())
    return _with_every_rider(riders, per_rider, keys).select(*keys, *PERFORMANCE_COLUMNS)


def performance_from_rollup(rollup: DataFrame, riders: DataFrame, year: int | None,
                            keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """``performance_totals`` from ``marts.daily_rollup``: sample means as summed daily sums
    over summed daily counts, maxima of daily maxima."""
    period = filter_year(rollup, year)

    def mean(total: str, count: str):
        return F.try_divide(F.sum(total).cast("double"), F.sum(count))

    agg = period.groupBy(*keys).agg(
        F.max("_max_hr").alias("_max_hr"),
        mean("_sum_hr", "_n_hr").alias("_avg_hr"),
        F.max("_max_cadence").alias("_max_cad"),
        mean("_sum_cadence", "_n_cadence").alias("_avg_cad"),
        F.max("_max_power").alias("_max_pw"),
        mean("_sum_power", "_n_power").alias("_avg_pw"),
        F.max("_max_speed_kmh").alias("_max_sp"),
        mean("_sum_speed_kmh", "_n_speed").alias("_avg_sp"),
    )
    per_rider = agg.select(*keys, *_performance_rounding())
    return _with_every_rider(riders, per_rider, keys).select(*keys, *PERFORMANCE_COLUMNS)


def _exact_shares(counts: list[str], scale: int, places: int) -> list:
    """Each count as a share of their sum, as ``Zone k`` columns, rounded from the counts so that ties are exact."""
    total = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    return [mean_half_away(F.col(c) * scale, total, places).alias(f"Zone {k}") for k, c in enumerate(counts, start=1)]


def _zone_percentages(summed: DataFrame, keys: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Five rows per group from summed band counts, on a 0-100 scale at 2 places."""
    counts = [f"_s{k}" for k in range(1, N_ZONES + 1)]
    wide = summed.select(*keys, *extra, *_exact_shares(counts, 100, 2))
    return wide.unpivot(
        [*keys, *extra], [f"Zone {k}" for k in range(1, N_ZONES + 1)], "zone_name", "percentage"
    )


def period_zone_distribution(zones: DataFrame, riders: DataFrame, year: int | None,
                             keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Share of time in each heart-rate zone over a period: five rows per rider, 0-100 at 2 places.

    Shares are null for a rider without zone rows in the period.
    """
    counts, _ = zone_columns(N_ZONES)
    summed = filter_year(zones, year).groupBy(*keys).agg(
        *[F.sum(c).alias(f"_s{k}") for k, c in enumerate(counts, start=1)]
    )
    summed = _with_every_rider(riders, summed, keys)
    return _zone_percentages(summed, keys)


# ---------------------------------------------------------------------------
# All riders, all years in one pass
# ---------------------------------------------------------------------------


def yearly_training_totals(training: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """``training_totals`` for every (rider, year) with dated sessions, in one aggregation."""
    dated = training.where(F.col("date").isNotNull()).withColumn("year", F.year("date").cast("int"))
    dist = F.col("distance_km").cast("decimal(20,1)")
    agg = dated.groupBy(*keys, "year").agg(
        F.count("date").alias("total_sessions"),
        F.sum(dist).alias("_dist"),
        F.count("distance_km").alias("_n_dist"),
        F.avg("duration").alias("avg_duration_seconds"),
    )
    return agg.select(
        *keys,
        "year",
        F.col("total_sessions").cast("bigint"),
        round_half_away(F.col("_dist").cast("double"), 2).alias("total_distance_km"),
        mean_half_away("_dist", "_n_dist", 2).alias("avg_distance_km"),
        "avg_duration_seconds",
    )


def yearly_performance(augmented: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """``performance_totals`` for every (rider, year of a non-null date), in one aggregation."""
    dated = augmented.where(F.col("date").isNotNull()).withColumn("year", F.year("date").cast("int"))
    agg = dated.groupBy(*keys, "year").agg(*_performance_aggs())
    return agg.select(*keys, "year", *_performance_rounding())


def yearly_zone_distribution(zones: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Zone shares (0-100, 2 places) for every (rider, year) with zone rows, five rows each."""
    counts, _ = zone_columns(N_ZONES)
    dated = zones.where(F.col("date").isNotNull()).withColumn("year", F.year("date").cast("int"))
    summed = dated.groupBy(*keys, "year").agg(*[F.sum(c).alias(f"_s{k}") for k, c in enumerate(counts, start=1)])
    return _zone_percentages(summed, keys, ("year",))


def period_summary(rollup: DataFrame, year: int | None, keys: tuple[str, ...] = ("rider_id",),
                   riders: DataFrame | None = None) -> DataFrame:
    """Training totals, performance figures, zone sums and latest date of a period, per rider,
    in one conditional aggregation over ``marts.daily_rollup``.

    Every rider with a rollup row gets a row, and so does every rider in ``riders``
    when given (so the rollup may cover only the period's samples); figures over an
    empty period are null (0 sessions). Results equal ``training_totals``,
    ``performance_totals`` and the band sums behind ``period_zone_distribution``, at the
    cost of one shuffle of rider-days.
    """
    from ridewire.functions import seconds_of_day

    if year is None:
        in_period = F.lit(True)
    else:
        first, last = year_bounds(year)
        in_period = F.col("date").between(F.lit(first), F.lit(last))
    dated = in_period & F.col("date").isNotNull()
    # The daily distance and duration, as the training mart rounds and computes them.
    distance = round_half_away(F.col("_sum_speed_ms") / 1000, 1)
    duration = (seconds_of_day("_last") - seconds_of_day("_first")).cast("bigint")

    def when_in(c):
        return F.when(in_period, c)

    def mean(total: str, count: str):
        return F.try_divide(F.sum(when_in(F.col(total))).cast("double"), F.sum(when_in(F.col(count))))

    has_zone = dated & (F.col("_n_zone") > 0)
    agg = rollup.groupBy(*keys).agg(
        F.count_if(dated).alias("total_sessions"),
        F.sum(when_in(distance).cast("decimal(20,1)")).alias("_dist"),
        F.count(when_in(distance)).alias("_n_dist"),
        F.avg(when_in(duration)).alias("avg_duration_seconds"),
        F.max(when_in(F.col("_max_hr"))).alias("_max_hr"),
        mean("_sum_hr", "_n_hr").alias("_avg_hr"),
        F.max(when_in(F.col("_max_cadence"))).alias("_max_cad"),
        mean("_sum_cadence", "_n_cadence").alias("_avg_cad"),
        F.max(when_in(F.col("_max_power"))).alias("_max_pw"),
        mean("_sum_power", "_n_power").alias("_avg_pw"),
        F.max(when_in(F.col("_max_speed_kmh"))).alias("_max_sp"),
        mean("_sum_speed_kmh", "_n_speed").alias("_avg_sp"),
        *[F.sum(F.when(has_zone, F.col(f"_z{k}"))).alias(f"_s{k}") for k in range(1, N_ZONES + 1)],
        F.max(F.when(F.col("date").isNotNull(), F.col("date"))).alias("latest_date"),
    )
    if riders is not None and keys:
        agg = riders.join(agg, list(keys), "left")
    return agg.select(
        *keys,
        F.coalesce(F.col("total_sessions"), F.lit(0)).cast("bigint").alias("total_sessions"),
        round_half_away(F.col("_dist").cast("double"), 2).alias("total_distance_km"),
        mean_half_away("_dist", "_n_dist", 2).alias("avg_distance_km"),
        "avg_duration_seconds",
        *_performance_rounding(),
        *[f"_s{k}" for k in range(1, N_ZONES + 1)],
        "latest_date",
    )


def zone_percentage_columns(summary: DataFrame) -> list:
    """0-100 shares at 2 places from the band sums of ``period_summary``, as ``Zone k`` columns."""
    return _exact_shares([f"_s{k}" for k in range(1, N_ZONES + 1)], 100, 2)


def rider_summary(rollup: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """One all-time row per rider from ``marts.daily_rollup``: training totals, performance
    figures and latest date, from one aggregation of the samples and one of rider-days."""
    return period_summary(rollup, None, keys).select(
        *keys, *TRAINING_TOTAL_COLUMNS, *PERFORMANCE_COLUMNS, "latest_date"
    )


def period_statistics(augmented: DataFrame, training: DataFrame, zones: DataFrame) -> DataFrame:
    """The period page's figures for every rider and selectable period, from the derived tables.

    ``period`` is the selector's label: ``All Years``, or a year in which the rider trained.
    The figures are those of ``training_totals``, ``performance_totals`` and
    ``period_zone_distribution`` for it, as numbers. Each table is aggregated once, for all
    periods together; samples without a date count only towards all years.
    """
    counts, _ = zone_columns(N_ZONES)
    dist = F.col("distance_km").cast("decimal(20,1)")

    def by_period(table: DataFrame, *figures) -> DataFrame:
        """Both groupings in one pass; the year is null for all years together and for rows without a date."""
        with_year = table.withColumn("year", F.year("date"))
        both = with_year.groupingSets([["rider_id", "year"], ["rider_id"]], "rider_id", "year").agg(F.grouping("year").alias("_all"), *figures)
        period = F.when(F.col("_all") == 1, ALL_YEARS_LABEL).otherwise(F.col("year").cast("string"))
        return both.withColumn("period", period).where("period is not null").drop("year", "_all")

    totals = by_period(
        training,
        F.count("date").alias("total_sessions"),
        F.sum(dist).alias("_dist"),
        F.count("distance_km").alias("_n_dist"),
        F.avg("duration").alias("avg_duration_seconds"),
    )
    performance = by_period(augmented, *_performance_aggs())
    in_zones = by_period(zones, *[F.sum(c).alias(f"_s{k}") for k, c in enumerate(counts, start=1)])
    joined = totals.join(performance, ["rider_id", "period"], "left").join(in_zones, ["rider_id", "period"], "left")
    shares = _exact_shares([f"_s{k}" for k in range(1, N_ZONES + 1)], 100, 2)
    return joined.select(
        "rider_id",
        "period",
        "total_sessions",
        round_half_away(F.col("_dist").cast("double"), 2).alias("total_distance_km"),
        mean_half_away("_dist", "_n_dist", 2).alias("avg_distance_km"),
        "avg_duration_seconds",
        *_performance_rounding(),
        *[share.alias(f"zone_{k}") for k, share in enumerate(shares, start=1)],
    )


# ---------------------------------------------------------------------------
# Day reports
# ---------------------------------------------------------------------------


def session_metrics(training: DataFrame, day: dt.date, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """One day's session figures per rider from the training mart; no row without training."""
    return filter_date(training, day).select(
        *keys,
        "distance_km",
        "duration",
        "max_heart_rate",
        "avg_heart_rate",
        "max_cadence",
        "avg_cadence",
        "max_power",
        "avg_power",
        F.col("max_speed_kmh").alias("max_speed"),
        F.col("avg_speed_kmh").alias("avg_speed"),
    )


def session_timeseries(augmented: DataFrame, day: dt.date, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """One day's per-second series per rider, oldest first."""
    return (
        filter_date(augmented, day)
        .select(*keys, "local_timestamp", "time", "power", "cadence", "heart_rate", "speed_kmh")
        .orderBy(*keys, "local_timestamp")
    )


def session_hr_chart(augmented: DataFrame, day: dt.date, birth_year: int,
                     keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """One day's heart rate and power per rider with the age-predicted maximum as a reference line."""
    max_hr = 220 - (day.year - birth_year)
    return (
        filter_date(augmented, day)
        .select(*keys, "local_timestamp", "heart_rate", "power", F.lit(max_hr).cast("bigint").alias("max_heart_rate"))
        .orderBy(*keys, "local_timestamp")
    )


def session_zone_distribution(zones: DataFrame, day: dt.date, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """One day's zone shares per rider as five rows, 0-1 at 4 places; none without a zone row."""
    counts, _ = zone_columns(N_ZONES)
    wide = filter_date(zones, day).select(*keys, *_exact_shares(counts, 1, 4))
    return wide.unpivot(list(keys), [f"Zone {k}" for k in range(1, N_ZONES + 1)], "zone_name", "percentage")


def iso_week_parts(date: str = "date") -> list:
    """Monday of the ISO week, ISO week-numbering year and ISO week number of a date."""
    d = F.col(date)
    iso_dow = ((F.dayofweek(d) + 5) % 7) + 1  # Monday 1 .. Sunday 7
    thursday = F.date_add(d, (F.lit(4) - iso_dow).cast("int"))
    return [
        F.date_add(d, (F.lit(1) - iso_dow).cast("int")).alias("week_start"),
        F.year(thursday).cast("int").alias("iso_year"),
        F.weekofyear(d).cast("int").alias("iso_week"),
    ]


def weekly_training_load(rollup: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Per rider and ISO week with dated sessions: sessions, distance (sum of the daily
    distances, already rounded), total duration and seconds in each heart-rate zone.

    Built from ``marts.daily_rollup``, so the week figures add up exactly to the daily marts.
    """
    from ridewire.functions import seconds_of_day

    dated = rollup.where(F.col("date").isNotNull()).select(
        *keys,
        *iso_week_parts("date"),
        round_half_away(F.col("_sum_speed_ms") / 1000, 1).cast("decimal(20,1)").alias("_distance"),
        (seconds_of_day("_last") - seconds_of_day("_first")).cast("bigint").alias("_duration"),
        *[f"_z{k}" for k in range(1, N_ZONES + 1)],
    )
    agg = dated.groupBy(*keys, "week_start", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_distance").alias("_dist"),
        F.sum("_duration").alias("duration_seconds"),
        *[F.sum(f"_z{k}").alias(f"time_zone_{k}") for k in range(1, N_ZONES + 1)],
    )
    return agg.select(
        *keys,
        "week_start",
        "iso_year",
        "iso_week",
        F.col("sessions").cast("bigint"),
        F.col("_dist").cast("double").alias("distance_km"),
        F.col("duration_seconds").cast("bigint"),
        *[F.col(f"time_zone_{k}").cast("bigint") for k in range(1, N_ZONES + 1)],
    )
