"""Batch and stream loads over a landing folder written with the test FIT writer."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ridewire.plans import ingest
from ridewire.sources.manifest import activity_manifest, completed_files
from ridewire.sources.tables import read_ride_samples

T0 = int(dt.datetime(2024, 3, 10, 6, 59, 30, tzinfo=dt.timezone.utc).timestamp())


def _write(folder: str, name: str, data: bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _paths(root: str) -> ingest.IngestPaths:
    return ingest.IngestPaths(raw=f"{root}/raw", status=f"{root}/status", quarantine=f"{root}/quarantine")


def _status(df) -> dict[str, tuple[str, int]]:
    return {r["file_name"]: (r["status"], r["rows_loaded"]) for r in df.collect()}


EXPECTED = {
    "a.fit": ("loaded", 30),
    "no_records.fit": ("empty", 0),
    "bad_crc.fit": ("corrupt", 0),
    "truncated.fit": ("error", 0),
    "junk.fit": ("error", 0),
    "zero.fit": ("error", 0),
    "no_power.fit": ("error", 0),
    "b c%+.fit": ("loaded", 1),
    "r[1].fit": ("loaded", 1),
    "UPPER.FIT": ("loaded", 1),
}


def test_append_reports_rows_and_target(spark, scratch_dir):
    from ridewire.sources.tables import RAW_SAMPLES_SCHEMA, append_samples

    rows = [(1, "a.fit", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 120, 200, 85, 8.0, None)] * 2
    df = spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)
    target = f"{scratch_dir}/raw"
    assert append_samples(df, target) == (2, target)
    assert append_samples(df, target) == (2, target)
    back = read_ride_samples(spark, target)
    assert back.count() == 4 and back.schema == RAW_SAMPLES_SCHEMA
