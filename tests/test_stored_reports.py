"""Reports read from stored tables, exact zone shares, merged samples and the log of past loads."""

from __future__ import annotations

import datetime as dt

import golden

from ridewire.operators import reports
from ridewire.operators.dedupe import deduplicate_samples
from ridewire.plans import refresh
from ridewire.plans.history import replay_daily_loads
from ridewire.sources.manifest import activity_manifest
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA, read_ride_samples

UTC = dt.timezone.utc


def test_period_statistics_read_the_stored_tables_only(spark, scratch_dir):
    spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA).write.parquet(f"{scratch_dir}/raw")
    refresh.rebuild_derived_tables(spark, read_ride_samples(spark, f"{scratch_dir}/raw"), f"{scratch_dir}/warehouse")
    statistics = reports.period_statistics(*refresh.read_derived(spark, f"{scratch_dir}/warehouse"))
    assert all("/warehouse/tables-" in path for path in statistics.inputFiles())
    rows = {r["period"]: r for r in refresh.publish_period_statistics(spark, f"{scratch_dir}/warehouse").collect()}
    assert set(rows) == {"All Years", "2023", "2024"}
    assert (rows["2023"]["total_sessions"], rows["2023"]["total_distance_km"], rows["2023"]["max_power"]) == (2, 1.8, 301.0)
    # 2023: 90, 0, 60, 0 and 60 samples in the five zones.
    assert [rows["2023"][f"zone_{k}"] for k in range(1, 6)] == [42.86, 0.0, 28.57, 0.0, 28.57]
    assert rows["All Years"]["total_sessions"] == 6


def test_zone_shares_at_exact_ties(spark):
    zones = "rider_id long, date date, time_zone_1 long, time_zone_2 long, time_zone_3 long, time_zone_4 long, time_zone_5 long"
    day = dt.date(2024, 5, 1)
    table = spark.createDataFrame([(1, day, 23, 137, 0, 0, 0), (2, day, 57, 743, 0, 0, 0)], zones)
    riders = table.select("rider_id")
    by_period = {(r[0], r[1]): r[2] for r in reports.period_zone_distribution(table, riders, 2024).collect()}
    by_day = {(r[0], r[1]): r[2] for r in reports.session_zone_distribution(table, day).collect()}
    assert by_period[1, "Zone 1"] == 14.38 and by_period[1, "Zone 3"] == 0.0
    assert by_day[2, "Zone 1"] == 0.0713


def test_copies_merge_under_the_smallest_name(spark):
    t = dt.datetime(2024, 5, 1, 8, tzinfo=UTC)
    rows = [
        (1, "b.fit", t, 120, 200, 80, 5.0, None),
        (1, "a.fit", t, 120, 200, 80, 5.0, None),
        (1, "Z.fit", t, 120, 201, 80, 5.0, None),
        (2, "b.fit", t, 120, 200, 80, 5.0, None),
        (1, "b.fit", None, 120, 200, 80, 5.0, None),
        (1, "b.fit", None, 120, 200, 80, 5.0, None),
    ]
    once = deduplicate_samples(spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA))
    names = sorted((r["rider_id"], r["file_name"], r["power"], r["timestamp"] is None) for r in once.collect())
    assert names == [(1, "Z.fit", 201, False), (1, "a.fit", 200, False), (1, "b.fit", 200, True), (1, "b.fit", 200, True), (2, "b.fit", 200, False)]
    assert sorted(deduplicate_samples(once).collect(), key=str) == sorted(once.collect(), key=str)
