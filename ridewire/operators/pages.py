"""Dashboard pages as one labelled row per rider.

The period page combines training totals, performance figures and zone shares; the
day page combines one day's session figures and zone shares. Labels are built with
JVM string functions from the rounded figures (see ``ridewire.functions.labels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions import N_ZONES, format_duration, integer_text, one_place


def _zones_wide(zone_rows: DataFrame, keys: tuple[str, ...], scale: float) -> DataFrame:
    """Five zone rows per rider back to ``zone_1..zone_5`` labels with one place and '%'."""
    wide = zone_rows.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("zone_name") == f"Zone {k}", F.col("percentage"))).alias(f"_z{k}")
            for k in range(1, N_ZONES + 1)
        ]
    )
    return wide.select(
        *keys, *[one_place(F.col(f"_z{k}") * scale, "%").alias(f"zone_{k}") for k in range(1, N_ZONES + 1)]
    )


def _join_per_rider(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join on the rider keys.

    A single-rider table (no keys) holds at most one row per side; the sides are then
    stacked and folded into one row by an aggregation, which keeps a row only when the
    left side has one.
    """
    if keys:
        return left.join(right, list(keys), "left")
    columns = [*left.columns, *[c for c in right.columns if c not in left.columns]]
    stacked = left.withColumn("_left", F.lit(1)).unionByName(right, allowMissingColumns=True)
    folded = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns], F.max("_left").alias("_left"))
    return folded.where(F.col("_left").isNotNull()).drop("_left")


def _figure_labels() -> list:
    return [
        integer_text("avg_heart_rate", " bpm").alias("avg_heart_rate"),
        integer_text("max_heart_rate", " bpm").alias("max_heart_rate"),
        integer_text("avg_power", " W").alias("avg_power"),
        integer_text("max_power", " W").alias("max_power"),
        one_place("avg_speed", " km/h").alias("avg_speed"),
        one_place("max_speed", " km/h").alias("max_speed"),
        integer_text("avg_cadence", " rpm").alias("avg_cadence"),
        integer_text("max_cadence", " rpm").alias("max_cadence"),
    ]


def global_statistics_page(totals: DataFrame, performance: DataFrame, zone_rows: DataFrame,
                           keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Period page labels per rider from ``training_totals``, ``performance_totals`` and
    ``period_zone_distribution`` (0-100 shares)."""
    zones = _zones_wide(zone_rows, keys, 1.0)
    joined = _join_per_rider(_join_per_rider(totals, performance, keys), zones, keys)
    return joined.select(
        *keys,
        integer_text("total_sessions", separators=True).alias("sessions"),
        one_place("total_distance_km", " km", separators=True).alias("total_distance"),
        one_place("avg_distance_km", " km").alias("avg_distance"),
        format_duration("avg_duration_seconds").alias("avg_duration"),
        *_figure_labels(),
        *[F.col(f"zone_{k}") for k in range(1, N_ZONES + 1)],
    )


def training_details_page(metrics: DataFrame, zone_rows: DataFrame,
                          keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Day page labels per rider from ``session_metrics`` and ``session_zone_distribution``
    (0-1 shares at 4 places, shown as percent). Zone labels are null without a zone row."""
    zones = _zones_wide(zone_rows, keys, 100.0)
    joined = _join_per_rider(metrics, zones, keys)
    return joined.select(
        *keys,
        one_place("distance_km", " km").alias("distance"),
        format_duration("duration").alias("duration"),
        *_figure_labels(),
        *[F.col(f"zone_{k}") for k in range(1, N_ZONES + 1)],
    )


def global_statistics_page_from_summary(summary: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Period page labels per rider from ``reports.period_summary``: one aggregation of
    rider-days instead of three reports and two joins."""
    from ridewire.operators.reports import zone_percentage_columns

    with_zones = summary.select("*", *zone_percentage_columns(summary))
    return with_zones.select(
        *keys,
        integer_text("total_sessions", separators=True).alias("sessions"),
        one_place("total_distance_km", " km", separators=True).alias("total_distance"),
        one_place("avg_distance_km", " km").alias("avg_distance"),
        format_duration("avg_duration_seconds").alias("avg_duration"),
        *_figure_labels(),
        *[one_place(F.col(f"`Zone {k}`"), "%").alias(f"zone_{k}") for k in range(1, N_ZONES + 1)],
    )
