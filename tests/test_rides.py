"""Rides, training stress and device clocks against plain loops. All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from support import assert_same_rows, spark_rows

from ridewire.operators.clocks import clock_shifts, repair_device_clocks
from ridewire.operators.rides import ride_table, ride_training_stress
from ridewire.plans.compaction import compact_sample_table
from ridewire.plans.ingest import IngestPaths, finish_stopped_runs
from ridewire.sources.file_index import loaded_file_index
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA, append_samples, publish_folder, read_ride_samples, replacement_path
from ridewire.streaming.marts_stream import raw_sample_stream
from ridewire.streaming.rides_stream import read_rides, stream_rides

UTC = dt.timezone.utc
MIDNIGHT = int(dt.datetime(2024, 5, 2, tzinfo=UTC).timestamp())


def at(second: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(second, UTC)


def made_up_samples() -> list[tuple]:
    rng = random.Random(7)
    times = {
        1: [*range(-3000, 2500), *range(2500, 4500, 7), 4495 + 1800, *range(8200, 8210)],  # over midnight, sparse, a pause of exactly 1800 s
        2: [-1801, 0, 1800, 3601, 86_399, 86_400 * 2],  # single samples around the limits
        3: range(0, 86_400 * 2 + 500, 1500),  # one ride over three days
        4: [*range(86_400 - 700, 86_400 + 700), *range(100)],
        None: range(40),
    }
    rows = []
    for rider, seconds in times.items():
        for t in seconds:
            sensors = [rng.randrange(60, 200), rng.choice([0, 150, 250, 700]), rng.randrange(110), rng.random() * 12, rng.random() * 12]
            sensors = [None if rng.random() < 0.1 else v for v in sensors]
            if rider == 4:
                sensors[0] = sensors[3] = sensors[4] = None
            if rider == 2:
                sensors[1] = None
            rows.append((rider, "a.fit", at(MIDNIGHT + t), *sensors))
    rows += [(r[0], "copy of a.fit", *r[2:]) for r in rows[::2]] + rows[::3]
    return [*rows, (1, "a.fit", None, 100, 100, 100, 1.0, 1.0)]


def rides_by_loop(rows: list[tuple]) -> dict:
    """(rider, first second) -> list of (second, weight, heart rate, power, cadence, speed)."""
    merged: dict = {}
    for rider, _, time, hr, power, cadence, speed, enhanced in rows:
        if time is not None:
            held = merged.setdefault((rider, int(time.timestamp())), [None] * 4)
            for i, v in enumerate([hr, power, cadence, enhanced if speed is None else speed]):
                held[i] = v if held[i] is None else held[i] if v is None else max(v, held[i])
    rides: dict = {}
    for rider in {r for r, _ in merged}:
        seconds = sorted(t for r, t in merged if r == rider)
        for before, t, after in zip([None, *seconds], seconds, [*seconds[1:], None]):
            if before is None or t - before > 1800:
                ride = rides[rider, t] = []
            ride.append((t, after - t if after and after - t <= 10 else 1, *merged[rider, t]))
    return rides


def test_rides_equal_those_of_a_loop(spark):
    rows = made_up_samples()
    expected = rides_by_loop(rows)
    found = {(r["rider_id"], int(r["start_timestamp"].timestamp())): r for r in ride_table(spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)).collect()}
    assert found.keys() == expected.keys() and len(found) == 11
    for key, ride in expected.items():
        row = found[key]
        assert int(row["end_timestamp"].timestamp()) == ride[-1][0]
        assert row["recorded_seconds"] == sum(s[1] for s in ride)
        for name, column, factor in (("heart_rate", 2, 1), ("power", 3, 1), ("cadence", 4, 1), ("speed_kmh", 5, 3.6)):
            known = [(s[1], s[column]) for s in ride if s[column] is not None]
            if known:
                assert row[f"avg_{name}"] == pytest.approx(factor * sum(w * v for w, v in known) / sum(w for w, _ in known))
                assert row[f"max_{name}"] == pytest.approx(factor * max(v for _, v in known))
            else:
                assert row[f"avg_{name}"] is None and row[f"max_{name}"] is None
        speeds = [s[1] * s[5] for s in ride if s[5] is not None]
        assert row["distance_km"] == (pytest.approx(sum(speeds) / 1000) if speeds else None)
        zones = [0] * 5
        for _, weight, hr, *_ in ride:
            if hr is not None:
                zones[sum(10 * hr >= limit * 190 for limit in (6, 7, 8, 9))] += weight
        assert [row[f"time_zone_{k}"] for k in range(1, 6)] == zones


def test_training_stress_equals_that_of_a_loop(spark):
    rows = made_up_samples()
    rides, best = rides_by_loop(rows), {}
    normalized = {}
    for (rider, start), ride in rides.items():
        watts = [0] * (ride[-1][0] - start + 1)
        for t, weight, _, power, *_ in ride:
            watts[t - start : t - start + weight] = [power or 0] * weight
        means = [sum(watts[i - 30 : i]) / 30 for i in range(30, len(watts) + 1)]
        measured = means and any(s[3] is not None for s in ride)
        normalized[rider, start] = (sum(m**4 for m in means) / len(means)) ** 0.25 if measured else None, len(watts)
        long = [sum(watts[i - 1200 : i]) / 1200 for i in range(1200, len(watts) + 1, 1)] if len(watts) < 20_000 else []
        best[rider] = max([best.get(rider, 0), *long])
    riders = spark.createDataFrame([(1, None), (2, 200), (3, 250), (4, 0)], "rider_id long, ftp_watts long")
    found = ride_training_stress(spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA), riders).collect()
    assert len(found) == len(rides)
    for row in found:
        power, seconds = normalized[row["rider_id"], int(row["start_timestamp"].timestamp())]
        threshold = {2: 200, 3: 250}.get(row["rider_id"]) or 0.95 * best[row["rider_id"]] or None
        intensity = power / threshold if power is not None and threshold else None
        stress = None if intensity is None else 100 * intensity**2 * seconds / 3600
        for name, value in (("normalized_power", power), ("threshold_power", threshold), ("intensity", intensity), ("stress", stress)):
            assert row[name] == (None if value is None else pytest.approx(value)), name


def test_clocks_are_set_once(spark):
    unset = int(dt.datetime(1989, 12, 31, 0, 5, tzinfo=UTC).timestamp())
    times = {
        "set.fit": [MIDNIGHT, MIDNIGHT + 1],
        "late.fit": [unset, unset + 3, unset + 3, MIDNIGHT + 50, MIDNIGHT + 51, None],
        "never.fit": [unset, None],
    }
    rows = [(1, name, None if t is None else at(t), None, 100, None, None, None) for name, ts in times.items() for t in ts]
    samples = spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)
    shifts = clock_shifts(samples)
    assert [r["file_name"] for r in shifts.where("shift is null").collect()] == ["never.fit"]
    once = repair_device_clocks(samples, shifts)
    found = sorted((r["file_name"], r["timestamp"].timestamp() if r["timestamp"] else 0) for r in once.collect())
    m = MIDNIGHT
    assert found == sorted([
        ("set.fit", m), ("set.fit", m + 1), ("late.fit", m + 46), ("late.fit", m + 49), ("late.fit", m + 49), ("late.fit", m + 50),
        ("late.fit", m + 51), ("late.fit", 0), ("never.fit", unset), ("never.fit", 0),
    ])
    again = repair_device_clocks(once, clock_shifts(once))
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()


def test_stream_gives_the_rides_of_the_whole_table(spark, scratch_dir):
    rows = [row for row in made_up_samples() if row[0] in (2, 4, None)]
    rows += [(5, "b.fit", at(MIDNIGHT + t), 100, 100, 100, 1.0, None) for t in (0, 3000, 1500)]  # the last one joins two rides
    samples = spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)
    root, arriving = f"{scratch_dir}/rides", f"{scratch_dir}/arriving"
    for part in (rows[: len(rows) // 3] + rows[-3:-1], rows[len(rows) // 3 : -3] + rows[-1:] + rows[:5]):
        spark.createDataFrame(part, RAW_SAMPLES_SCHEMA).coalesce(1).write.mode("append").parquet(arriving)
        stream_rides(spark, raw_sample_stream(spark, arriving), root).awaitTermination()
    assert_same_rows(spark_rows(read_rides(spark, root)), spark_rows(ride_table(samples)))


def test_compaction_keeps_rows_and_later_loads(spark, scratch_dir):
    paths = IngestPaths(raw=f"{scratch_dir}/raw", status=f"{scratch_dir}/status", quarantine=f"{scratch_dir}/quarantine")
    rows = [row for row in made_up_samples() if row[0] == 4]
    samples = spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)
    for _ in range(3):
        append_samples(samples.repartition(4), paths.raw)
    expected = sorted([(4, name, 3 * sum(r[1] == name for r in rows)) for name in ("a.fit", "copy of a.fit")])
    for _ in range(2):
        assert sorted(map(tuple, compact_sample_table(spark, paths).collect())) == expected
        stored = read_ride_samples(spark, paths.raw)
        assert len(stored.inputFiles()) == 1
        assert stored.exceptAll(samples.union(samples).union(samples)).isEmpty() and stored.count() == 3 * len(rows)
    # A compaction that stopped between its two renames is finished by what runs next.
    publish_folder(spark, paths.raw, replacement_path(paths.raw))
    finish_stopped_runs(spark, paths)
    assert sorted(map(tuple, loaded_file_index(spark, paths.raw).collect())) == expected


def test_samples_are_dealt_to_a_fixed_number_of_tasks(spark):
    samples = spark.createDataFrame(made_up_samples(), RAW_SAMPLES_SCHEMA)
    assert "REPARTITION_BY_NUM" in ride_table(samples)._jdf.queryExecution().executedPlan().toString()
