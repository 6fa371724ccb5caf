"""Marts and reports on the hand-checked sample set, plus invariants."""

from __future__ import annotations

import datetime as dt

import golden
import pytest

from ridewire.functions import format_duration
from ridewire.operators import enrich, marts, quality, reports
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def aug(raw):
    return enrich.augment_records(raw)


def test_training_mart(aug):
    got = {r["date"]: tuple(r)[1:] for r in marts.daily_training(aug).collect()}
    assert len(got) == len(golden.TRAINING)
    for row in golden.TRAINING:
        assert got[row[0]] == row, row[0]


def test_zone_mart(aug):
    got = marts.daily_zones(enrich.hr_intensity(aug)).collect()
    assert {r["date"] for r in got} == set(golden.ZONES)
    for r in got:
        counts = tuple(r[f"time_zone_{k}"] for k in range(1, 6))
        assert counts == golden.ZONES[r["date"]]
        total = sum(counts)
        for k in range(1, 6):
            assert r[f"percentage_time_zone_{k}"] == pytest.approx(counts[k - 1] / total)


def test_period_reports(aug):
    training = marts.daily_training(aug)
    zones = marts.daily_zones(enrich.hr_intensity(aug))
    riders = reports.riders_of(training)
    expect = {
        None: ((6, 2.7, 0.54, 3899.833333), (180, 135, 100, 75, 301, 160, 43.2, 27.0),
               (28.13, 9.38, 37.5, 3.13, 21.88)),
        2023: ((2, 1.8, 0.9, 9851.0), (180, 136, 100, 69, 301, 150, 43.2, 24.8), (42.86, 0.0, 28.57, 0.0, 28.57)),
        2024: ((4, 0.9, 0.3, 924.25), (171, 133, 96, 88, 260, 183, 39.6, 32.4), (0.0, 27.27, 54.55, 9.09, 9.09)),
        2022: ((0, None, None, None), (None,) * 8, (None,) * 5),
    }
    for year, (tot, perf, zone) in expect.items():
        t = reports.training_totals(training, riders, year).collect()[0]
        assert (t["total_sessions"], t["total_distance_km"], t["avg_distance_km"]) == tot[:3]
        assert t["avg_duration_seconds"] == (pytest.approx(tot[3]) if tot[3] is not None else None)
        p = reports.performance_totals(aug, riders, year).collect()[0]
        assert tuple(p)[1:] == perf
        z = {r["zone_name"]: r["percentage"] for r in reports.period_zone_distribution(zones, riders, year).collect()}
        assert tuple(z[f"Zone {k}"] for k in range(1, 6)) == zone


def test_day_reports(aug):
    zones = marts.daily_zones(enrich.hr_intensity(aug))
    day = dt.date(2023, 4, 4)
    rows = {r["zone_name"]: r["percentage"] for r in reports.session_zone_distribution(zones, day).collect()}
    assert rows == {"Zone 1": 0.3333, "Zone 2": 0.0, "Zone 3": 0.3333, "Zone 4": 0.0, "Zone 5": 0.3333}
    assert reports.session_zone_distribution(zones, dt.date(2024, 6, 1)).count() == 0
    series = reports.session_timeseries(aug, dt.date(2024, 3, 10)).collect()
    assert [r["local_timestamp"] for r in series] == sorted(r["local_timestamp"] for r in series)
    assert len(series) == 60
    latest = reports.latest_session(aug).collect()
    assert latest[0]["date"] == dt.date(2024, 11, 3)
    years = [r["year"] for r in reports.available_years(aug).collect()]
    assert years == [2024, 2023]


def test_duration_label(spark):
    df = spark.createDataFrame([(3899.833333,), (360000.0,), (None,)], "s DOUBLE")
    assert [r[0] for r in df.select(format_duration("s")).collect()] == ["01:04:59", "100:00:00", None]


def test_checks_find_repeated_autumn_hour(aug):
    training = marts.daily_training(aug)
    zones = marts.daily_zones(enrich.hr_intensity(aug))
    nulls = {r["column_name"]: r["failures"] for r in quality.check_not_null(aug, training, zones).collect()
             if r["table_name"] == "augmented_data"}
    assert nulls == {"file_name": 0, "local_timestamp": 0, "date": 0, "time": 0}
    repeated = quality.check_unique(aug, training, zones).collect()
    assert len(repeated) == 10 and all(r["value"].startswith("2024-11-03 01:30:0") for r in repeated)
    report = {(r["table_name"], r["column_name"], r["test"]): r["failures"]
              for r in quality.run_data_tests(aug, training, zones).collect()}
    assert len(report) == 11 and report[("augmented_data", "local_timestamp", "unique")] == 10


def test_results_do_not_depend_on_session_time_zone(spark, raw):
    def run():
        return sorted(tuple(r) for r in marts.daily_training(enrich.augment_records(raw)).collect())

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == tokyo == ny


def test_zone_counts_add_up_and_survive_repartitioning(aug):
    zones = marts.daily_zones(enrich.hr_intensity(aug.repartition(5, "file_name")))
    totals = {r["date"]: sum(r[f"time_zone_{k}"] for k in range(1, 6)) for r in zones.collect()}
    hr_days = aug.where("heart_rate IS NOT NULL").groupBy("date").count().collect()
    assert totals == {r["date"]: r["count"] for r in hr_days}


def test_rollup_gives_the_same_marts_and_figures(aug):
    rollup = marts.daily_rollup(aug)
    assert sorted(tuple(r) for r in marts.training_from_rollup(rollup).collect()) == sorted(
        tuple(r) for r in marts.daily_training(aug).collect()
    )
    assert sorted(tuple(r) for r in marts.zones_from_rollup(rollup).collect()) == sorted(
        tuple(r) for r in marts.daily_zones(enrich.hr_intensity(aug)).collect()
    )
    riders = reports.riders_of(marts.daily_training(aug))
    for year in (None, 2023, 2024, 2022):
        assert reports.performance_from_rollup(rollup, riders, year).collect() == \
            reports.performance_totals(aug, riders, year).collect()


def test_period_summary_equals_the_three_reports(aug):
    rollup = marts.daily_rollup(aug)
    training = marts.daily_training(aug)
    zones = marts.daily_zones(enrich.hr_intensity(aug))
    riders = reports.riders_of(training)
    for year in (None, 2023, 2024, 2022):
        summary = reports.period_summary(rollup, year).collect()[0]
        totals = reports.training_totals(training, riders, year).collect()[0]
        perf = reports.performance_totals(aug, riders, year).collect()[0]
        for c in reports.TRAINING_TOTAL_COLUMNS:
            assert summary[c] == totals[c], (year, c)
        for c in reports.PERFORMANCE_COLUMNS:
            assert summary[c] == perf[c], (year, c)
        shares = {r["zone_name"]: r["percentage"]
                  for r in reports.period_zone_distribution(zones, riders, year).collect()}
        wide = reports.period_summary(rollup, year).select(*reports.zone_percentage_columns(
            reports.period_summary(rollup, year))).collect()[0]
        assert [wide[f"Zone {k}"] for k in range(1, 6)] == [shares[f"Zone {k}"] for k in range(1, 6)]


def test_renamed_copies_are_confirmed_exactly(spark):
    from ridewire.operators import inventory

    base = [(1, "a.fit", None, 100, 200, 80, 5.0, None), (1, "a.fit", None, 100, 200, 80, 5.0, None)]
    rows = base + [(1, "copy of a.fit", *r[2:]) for r in base]
    # Same values once each, and nulls in different places: not copies of a.fit.
    rows += [(1, "b.fit", None, 100, 200, 80, 5.0, None)]
    rows += [(1, "c.fit", None, 100, 200, 80, None, 5.0), (1, "c.fit", None, 100, 200, 80, None, 5.0)]
    rows += [(2, "a.fit", *base[0][2:]), (2, "a.fit", *base[0][2:])]
    df = spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)
    got = sorted(tuple(r) for r in inventory.renamed_copy_loads(df).collect())
    assert got == [(1, "a.fit", 2, "a.fit"), (1, "copy of a.fit", 2, "a.fit")]


def test_weekly_load_iso_weeks(aug):
    weeks = {(r["iso_year"], r["iso_week"]): r for r in reports.weekly_training_load(marts.daily_rollup(aug)).collect()}
    assert weeks[(2023, 52)]["week_start"] == dt.date(2023, 12, 25)
    assert weeks[(2024, 1)]["week_start"] == dt.date(2024, 1, 1)
    assert weeks[(2023, 14)]["duration_seconds"] == 19673 and weeks[(2023, 14)]["distance_km"] == 1.6
    assert tuple(weeks[(2023, 14)][f"time_zone_{k}"] for k in range(1, 6)) == (60, 0, 60, 0, 60)
    assert sum(r["sessions"] for r in weeks.values()) == 6


def test_date_text_round_trip(spark):
    from ridewire.functions import date_text, parse_date

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "d DATE")
        rows = df.select(date_text("d").alias("t"), parse_date(date_text("d")).alias("back")).collect()
        assert [tuple(r) for r in rows] == [("2024-02-29", dt.date(2024, 2, 29)), (None, None)]
        bad = spark.createDataFrame([("not a date",)], "t STRING").select(parse_date("t")).collect()
        assert bad[0][0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_zone_of_each_row(spark):
    from pyspark.sql import functions as F

    from ridewire.functions import to_local_timestamp

    rows = [(dt.datetime(2024, 3, 31, h, 30, tzinfo=dt.timezone.utc), "Europe/Berlin") for h in (0, 1)]
    local = spark.createDataFrame(rows, "ts TIMESTAMP, tz STRING").select(to_local_timestamp("ts", F.col("tz"))).collect()
    # Berlin switches to summer time at 01:00 UTC.
    assert [r[0] for r in local] == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 3, 30)]


def test_mean_distance_rounds_exact_ties_up(spark):
    from ridewire.operators import reports

    rows = [(1, dt.date(2024, 1, d), km, 60) for d, km in ((1, 20.0), (2, 20.0), (3, 20.0), (4, 17.1))]
    training = spark.createDataFrame(rows, "rider_id BIGINT, date DATE, distance_km DOUBLE, duration BIGINT")
    riders = spark.createDataFrame([(1,), (2,)], "rider_id BIGINT")
    got = {r.rider_id: r.avg_distance_km for r in reports.training_totals(training, riders, 2024).collect()}
    assert got == {1: 19.28, 2: None}
    assert reports.yearly_training_totals(training).first().avg_distance_km == 19.28


def test_busy_rider_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from ridewire.operators import enrich

    samples = spark.range(5000).select((F.col("id") % 50 == 0).cast("bigint").alias("rider_id"), F.col("id").alias("power"))
    riders = spark.createDataFrame([(0, "Asia/Kolkata", dt.date(1990, 1, 1))], "rider_id BIGINT, time_zone STRING, birth_date DATE")
    joined = enrich.with_rider_profile(samples, riders)
    assert joined.groupBy("rider_id", "profile_time_zone").count().count() == 2 and joined.count() == 5000
    plan = enrich.join_riders(samples.hint("merge"), riders)._jdf.queryExecution().toString()
    assert "hashpartitioning(rider_id" in plan and "_salt" in plan.split("hashpartitioning(rider_id")[1][:40]


def test_checks_deal_samples_to_a_fixed_number_of_tasks(spark):
    times = [None, None, None, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 13)]
    aug = enrich.augment_records(spark.createDataFrame([(1, "a", t, None, None, None, None, None) for t in times], RAW_SAMPLES_SCHEMA))
    tables = aug, marts.daily_training(aug), marts.daily_zones(enrich.hr_intensity(aug))
    report = quality.run_data_tests(*tables)
    found = {(r["column_name"], r["test"]): r["failures"] for r in report.where("table_name = 'augmented_data'").collect()}
    assert found == {("file_name", "not_null"): 0, ("local_timestamp", "not_null"): 3, ("date", "not_null"): 3, ("time", "not_null"): 3, ("local_timestamp", "unique"): 1}
    for checks in (report, quality.check_unique(*tables)):
        assert "REPARTITION_BY_NUM" in checks._jdf.queryExecution().executedPlan().toString()
