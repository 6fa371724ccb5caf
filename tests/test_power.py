"""Power zones relative to each rider's threshold power."""

from __future__ import annotations

import datetime as dt

from ridewire.operators import enrich, power
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA, RIDERS_SCHEMA

UTC = dt.timezone.utc


def test_power_zone_counts_and_missing_ftp(spark):
    t = dt.datetime(2024, 5, 5, 14, 0, tzinfo=UTC)
    # Watts for an FTP of 200: 110 W is exactly 55 % (zone 1), 150 W exactly 75 % (zone 2),
    # 151 W just above (zone 3), 400 W is 200 % (zone 7); made up for the test.
    watts = [100, 110, 150, 151, 181, 211, 241, 400, None]
    rows = [(1, "a.fit", t + dt.timedelta(seconds=i), 150, w, 90, 9.0, None) for i, w in enumerate(watts)]
    rows += [(2, "b.fit", t, 150, 300, 90, 9.0, None)]
    samples = enrich.augment_records(spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA))
    riders = spark.createDataFrame(
        [(1, "Made-up rider", None, None, None, 200, t), (2, "Another made-up rider", None, None, None, None, t)],
        RIDERS_SCHEMA,
    )
    out = {r["rider_id"]: r for r in power.daily_power_and_hr_zones(samples, riders).collect()}
    assert [out[1][f"power_zone_{k}"] for k in range(1, 8)] == [2, 1, 1, 1, 1, 1, 1]
    assert out[1]["ftp_watts"] == 200
    assert out[2]["ftp_watts"] is None and out[2]["power_zone_1"] is None
    assert out[2]["hr_time_zone_3"] == 1  # 150 / 190 is in heart-rate zone 3
