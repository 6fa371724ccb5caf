"""The single-rider layout (no rider column, ``keys=()``) gives the hand-checked results."""

from __future__ import annotations

import datetime as dt

import golden
import pytest

from ridewire.operators import enrich, marts, pages, quality, reports
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA

NO_KEYS = ()


@pytest.fixture(scope="module")
def aug(spark):
    raw = spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA).drop("rider_id")
    return enrich.augment_records(raw, keys=NO_KEYS)


def test_marts_without_rider_column(aug):
    training = {r["date"]: tuple(r) for r in marts.daily_training(aug, keys=NO_KEYS).collect()}
    assert [training[row[0]] for row in golden.TRAINING] == golden.TRAINING
    zones = marts.daily_zones(enrich.hr_intensity(aug, keys=NO_KEYS), keys=NO_KEYS).collect()
    assert {r["date"]: tuple(r)[1:6] for r in zones} == golden.ZONES


def test_empty_period_gives_one_row(aug):
    training = marts.daily_training(aug, keys=NO_KEYS)
    zones = marts.daily_zones(enrich.hr_intensity(aug, keys=NO_KEYS), keys=NO_KEYS)
    assert reports.training_totals(training, None, 2022, NO_KEYS).collect() == [(0, None, None, None)]
    assert reports.performance_totals(aug, None, 2022, NO_KEYS).collect() == [(None,) * 8]
    shares = reports.period_zone_distribution(zones, None, 2022, NO_KEYS).collect()
    assert sorted(r["zone_name"] for r in shares) == [f"Zone {k}" for k in range(1, 6)]
    assert all(r["percentage"] is None for r in shares)
    totals = reports.training_totals(training, None, None, NO_KEYS).collect()[0]
    assert (totals["total_sessions"], totals["total_distance_km"], totals["avg_distance_km"]) == (6, 2.7, 0.54)


def test_pages_and_selectors_without_rider_column(aug):
    training = marts.daily_training(aug, keys=NO_KEYS)
    zones = marts.daily_zones(enrich.hr_intensity(aug, keys=NO_KEYS), keys=NO_KEYS)
    totals = reports.training_totals(training, None, None, NO_KEYS)
    perf = reports.performance_totals(aug, None, None, NO_KEYS)
    shares = reports.period_zone_distribution(zones, None, None, NO_KEYS)
    page = pages.global_statistics_page(totals, perf, shares, NO_KEYS).collect()[0]
    assert page["sessions"] == "6" and page["avg_duration"] == "01:04:59" and page["zone_1"] == "28.1%"
    day = dt.date(2023, 4, 4)
    metrics = reports.session_metrics(training, day, NO_KEYS)
    day_page = pages.training_details_page(metrics, reports.session_zone_distribution(zones, day, NO_KEYS), NO_KEYS)
    row = day_page.collect()[0]
    assert row["distance"] == "1.6 km" and row["zone_1"] == "33.3%" and row["max_power"] == "301 W"
    labels = [tuple(r) for r in reports.year_options(aug, None, NO_KEYS).collect()]
    assert sorted(labels) == [(0, "All Years"), (1, "2024"), (2, "2023")]
    assert reports.latest_session(aug, NO_KEYS).collect()[0]["date"] == dt.date(2024, 11, 3)
    report = quality.run_data_tests(aug, training, zones, NO_KEYS).collect()
    assert {(r["table_name"], r["column_name"]): r["failures"] for r in report if r["test"] == "unique"} == {
        ("augmented_data", "local_timestamp"): 10, ("training", "date"): 0, ("zone", "date"): 0}


def test_day_page_without_training_gives_no_row(aug):
    training = marts.daily_training(aug, keys=NO_KEYS)
    zones = marts.daily_zones(enrich.hr_intensity(aug, keys=NO_KEYS), keys=NO_KEYS)
    day = dt.date(2022, 2, 2)
    metrics = reports.session_metrics(training, day, NO_KEYS)
    page = pages.training_details_page(metrics, reports.session_zone_distribution(zones, day, NO_KEYS), NO_KEYS)
    assert page.count() == 0
    # A day with training but no heart rate has a row with null zone labels.
    no_hr = reports.session_metrics(training, dt.date(2024, 6, 1), NO_KEYS)
    row = pages.training_details_page(
        no_hr, reports.session_zone_distribution(zones, dt.date(2024, 6, 1), NO_KEYS), NO_KEYS
    ).collect()
    assert len(row) == 1 and row[0]["zone_1"] is None and row[0]["duration"] == "00:00:00"
