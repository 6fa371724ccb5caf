"""Full rebuilds and incremental merges of the derived tables."""

from __future__ import annotations

import datetime as dt
import os

import golden
import pytest

from ridewire.operators import enrich, marts
from ridewire.plans import refresh
from ridewire.sources.manifest import activity_manifest, completed_files
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rebuild_reports_counts_and_replaces_tables(spark, scratch_dir):
    raw = spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA)
    counts = {r["table_name"]: r["rows"] for r in refresh.rebuild_derived_tables(spark, raw, scratch_dir).collect()}
    assert counts == {"augmented_data": 381, "training": 6, "zone": 5}
    again = refresh.rebuild_derived_tables(spark, raw.limit(60), scratch_dir).collect()
    assert {r["table_name"]: r["rows"] for r in again}["augmented_data"] == 60
    aug, training, zone = refresh.read_derived(spark, scratch_dir)
    assert aug.count() == 60 and training.count() == 1


def test_a_failed_rebuild_leaves_the_tables(spark, scratch_dir, monkeypatch):
    raw = spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA)
    refresh.rebuild_derived_tables(spark, raw, scratch_dir)

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, "publish_folder", stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.rebuild_derived_tables(spark, raw.limit(60), scratch_dir)
    assert [table.count() for table in refresh.read_derived(spark, scratch_dir)] == [381, 6, 5]


def test_one_table_is_replaced_in_full(spark, scratch_dir):
    raw = spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA)
    refresh.rebuild_derived_tables(spark, raw, scratch_dir)
    for _ in range(2):
        refresh.replace_table(marts.daily_training(enrich.augment_records(raw.limit(60))), scratch_dir, "training")
        assert [table.count() for table in refresh.read_derived(spark, scratch_dir)] == [381, 1, 5]
