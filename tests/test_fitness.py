"""Power curve and fitness trend against sums over every window and every day. All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ridewire.operators.fitness import fitness_trend, power_duration_curve

UTC = dt.timezone.utc
MIDNIGHT = int(dt.datetime(2024, 5, 2, tzinfo=UTC).timestamp())
ZONES = ", ".join(f"time_zone_{k} long" for k in range(1, 6))


def best_windows(power: dict[int, int], seconds: tuple[int, ...]) -> dict[int, tuple[float, int]]:
    found = {}
    for n in seconds:
        sums = [(-sum(power.get(t, 0) for t in range(start, start + n)), start) for start in power if start + n - 1 in power]
        if sums:
            total, start = min(sums)
            found[n] = (-total / n, start)
    return found


def test_power_curve_over_gaps_midnight_and_repeats(spark):
    rng = random.Random(4)
    rides = {
        1: {MIDNIGHT + t: rng.choice([0, 150, 200, 900]) for t in range(-90, 120) if t % 17},  # over midnight, with gaps
        2: {MIDNIGHT + t: 200 for t in range(3)},  # shorter than most windows
        3: {MIDNIGHT + t: 100 for t in range(60)},  # ties: the earliest wins
        None: {MIDNIGHT + 86_399 + t: t for t in range(20)},
    }
    rows = [(rider, dt.datetime.fromtimestamp(t, UTC), watts) for rider, ride in rides.items() for t, watts in ride.items()]
    rows += [(rider, t, watts - 1) for rider, t, watts in rows[::3]] + rows[::2]  # weaker and equal samples of the same second
    rows += [(1, None, 5_000), (1, dt.datetime.fromtimestamp(MIDNIGHT, UTC), None), (9, dt.datetime.fromtimestamp(MIDNIGHT, UTC), None)]
    samples = spark.createDataFrame(rows, "rider_id long, timestamp timestamp, power long")
    seconds = (2, 5, 60, 150)
    found = {}
    for row in power_duration_curve(samples, seconds).collect():
        found.setdefault(row["rider_id"], {})[row["seconds"]] = (row["best_power"], int(row["start_timestamp"].astimezone(UTC).timestamp()))
    assert found == {rider: best_windows(ride, seconds) for rider, ride in rides.items()}


def test_a_busy_rider_is_spread_by_day(spark):
    days = spark.range(0, 40).selectExpr("id div 100 as rider_id", f"timestamp_seconds({MIDNIGHT} + id * 86400) as timestamp", "id as power")
    plan = power_duration_curve(days)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan  # tasks that Spark doesn't merge
    assert "hashpartitioning(rider_id" in plan and "day" in plan.split("hashpartitioning(rider_id")[-1].split(")")[0]


def test_fitness_fades_over_weeks_and_decades(spark):
    dates = [dt.date(1989, 12, 31), dt.date(1990, 1, 1), dt.date(2023, 12, 30), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2025, 7, 1)]
    rows = [(rider, day, 600 * i, 60, 0, 30 * rider, 120) for rider in (1, 2) for i, day in enumerate(dates)]
    found = {(r["rider_id"], r["date"]): r[2:] for r in fitness_trend(spark.createDataFrame(rows, f"rider_id long, date date, {ZONES}")).collect()}
    assert len(found) == len(rows)
    for rider in (1, 2):
        loads = {day: (a + 2 * b + 3 * c + 4 * d + 5 * e) / 60 for r, day, a, b, c, d, e in rows if r == rider}
        for day, load in loads.items():
            expected = [sum(x / n * ((n - 1) / n) ** (day - at).days for at, x in loads.items() if at <= day) for n in (42, 7)]
            assert found[rider, day] == pytest.approx((load, *expected), rel=1e-9)
