"""Streaming marts equal the batch marts, also after a stop and a restart with late rows."""

from __future__ import annotations

import shutil
from pathlib import Path

import golden
import pytest

from ridewire import catalog
from ridewire.operators import enrich, marts, rides
from ridewire.plans import refresh
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA
from ridewire.streaming import marts_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_marts_restart_equals_batch(spark, scratch_dir):
    rows = golden.rows()
    # Late rows: the oldest day arrives last.
    early, late = rows[180:], rows[:180]
    src = f"{scratch_dir}/raw"
    paths = {"training": f"{scratch_dir}/training", "zone": f"{scratch_dir}/zone"}
    ck = f"{scratch_dir}/marts-ck"

    def run():
        stream = marts_stream.raw_sample_stream(spark, src, max_files_per_trigger=1)
        marts_stream.stream_daily_marts(spark, stream, paths["training"], paths["zone"], ck).awaitTermination()

    spark.createDataFrame(early, RAW_SAMPLES_SCHEMA).coalesce(2).write.parquet(f"{src}/part=1")
    run()
    spark.createDataFrame(late, RAW_SAMPLES_SCHEMA).coalesce(1).write.parquet(f"{src}/part=2")
    run()

    full = enrich.augment_records(spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA))
    expected = {"training": marts.daily_training(full), "zone": marts.daily_zones(enrich.hr_intensity(full))}
    for mart in ("training", "zone"):
        got = refresh.read_mart(spark, paths[mart]).select(*expected[mart].columns)
        assert _rows(got) == _rows(expected[mart])


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_of_one_or_many_files(spark, scratch_dir, files):
    table = f"{scratch_dir}/ride_samples.parquet"
    written = table if files > 1 else f"{scratch_dir}/written"
    spark.createDataFrame(golden.rows(), RAW_SAMPLES_SCHEMA).repartition(files).write.parquet(written)
    if files == 1:
        shutil.copy(next(Path(written).glob("part-*")), table)
    assert _rows(catalog.stream_daily_training(spark, scratch_dir)) == _rows(catalog.build_training_table(spark, scratch_dir))
    assert _rows(catalog.stream_daily_zone_time(spark, scratch_dir)) == _rows(catalog.build_zone_table(spark, scratch_dir))
    assert _rows(catalog.stream_ride_table(spark, scratch_dir)) == _rows(rides.ride_table(spark.read.parquet(table)))
