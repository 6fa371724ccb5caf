"""Rewriting the raw sample table after many small loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.plans.ingest import IngestPaths, finish_stopped_runs
from ridewire.sources.file_index import add_to_index, loaded_file_index
from ridewire.sources.tables import finish_replacement, hidden_folder, new_run_id, publish_folder, read_ride_samples, replacement_path


def compact_sample_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rewrite the raw table's many small pieces as few, sorted by rider and time; returns the index of loaded files.

    All rows stay, repeats included. The new table is written in full beside the old one and
    takes its place by renames, which the next load or compaction finishes if this one stops.
    Loads and compactions must not run at the same time.
    """
    finish_stopped_runs(spark, paths)
    part = f"compacted-{new_run_id()}"
    written = hidden_folder(f"{paths.raw}-compaction")
    rows = read_ride_samples(spark, paths.raw).hint("rebalance", "rider_id")
    rows.sortWithinPartitions("rider_id", "timestamp").write.parquet(f"{written}/{part}")
    names = read_ride_samples(spark, f"{written}/{part}").where("file_name is not null").groupBy("rider_id", "file_name")
    add_to_index(names.agg(F.count(F.lit(1)).alias("samples")), paths.raw, part)
    publish_folder(spark, written, replacement_path(paths.raw))
    finish_replacement(spark, paths.raw)
    return loaded_file_index(spark, paths.raw)
