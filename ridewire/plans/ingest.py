"""Incremental load of activity files into the raw sample table.

One run: manifest -> drop the in-progress file -> anti-join against loaded names and
files already set aside -> open and decode the rest in parallel -> stage the decoded
result -> publish samples, quarantine list and statuses from it.

Guarantees:

* A file loads whole or not at all (the decoder emits a file's samples only when the
  whole file decodes).
* Each of the three tables gets one part a run, which appears by a rename. A run stopped
  after its staging is finished by the next one from what it staged, parts that are there
  already stay, and a run stopped earlier leaves nothing that readers see. So each file's
  samples are there once, and each file has a status.
* ``empty`` and ``corrupt`` files are kept aside in the quarantine table and not tried
  again; ``error`` files are tried again on every run. Input files are never changed.
* A missing raw table counts as nothing loaded; any other failure to read it stops the run.
* One load runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewire.sources import decode, manifest
from ridewire.sources.file_index import add_to_index, loaded_file_index
from ridewire.sources.fit import STATUS_CORRUPT, STATUS_EMPTY, STATUS_LOADED
from ridewire.sources.tables import (
    append_samples,
    cut_lineage,
    delete_own_folder,
    finish_replacement,
    new_run_id,
    part_names,
    table_exists,
    write_part,
)

STATUS_COLUMNS = ("rider_id", "file_name", "status", "rows_loaded")
STATUS_SCHEMA = "rider_id BIGINT, file_name STRING, status STRING, rows_loaded BIGINT, run_id STRING"


@dataclass(frozen=True)
class IngestPaths:
    """Where a load reads and writes."""

    raw: str  # raw sample table, appended to
    status: str  # status log: one row per new file per run
    quarantine: str  # files kept aside: non-loaded statuses

    @property
    def staged(self) -> str:
        """Decoded files of runs that are not finished."""
        return f"{self.status}-staged"


def _empty_loaded(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "rider_id BIGINT, file_name STRING")


def loaded_names(spark: SparkSession, raw_path: str) -> DataFrame:
    """(rider_id, file_name) already loaded, from the index; empty when the raw table does not exist yet."""
    return loaded_file_index(spark, raw_path).select("rider_id", "file_name").distinct()


def set_aside_names(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Files recorded as empty or corrupt by earlier runs; these are not tried again."""
    if not table_exists(spark, quarantine_path):
        return _empty_loaded(spark)
    q = spark.read.schema(STATUS_SCHEMA).parquet(quarantine_path)
    return q.where(F.col("status").isin(STATUS_EMPTY, STATUS_CORRUPT)).select("rider_id", "file_name").distinct()


def files_to_load(
    spark: SparkSession, files: DataFrame, paths: IngestPaths, loaded_elsewhere: DataFrame | None = None
) -> DataFrame:
    """Completed files of the listing that are neither loaded nor set aside; their content is not read."""
    return _not_loaded(spark, manifest.completed_files(manifest.activity_manifest(files)), paths, loaded_elsewhere)


def _not_loaded(spark: SparkSession, candidates: DataFrame, paths: IngestPaths, loaded_elsewhere: DataFrame | None) -> DataFrame:
    loaded = loaded_names(spark, paths.raw)
    if loaded_elsewhere is not None:
        loaded = loaded.unionByName(loaded_elsewhere.select("rider_id", "file_name"))
    pending = manifest.new_files(candidates, loaded)
    return pending.join(set_aside_names(spark, paths.quarantine), ["rider_id", "file_name"], "left_anti")


def status_rows(status: DataFrame) -> DataFrame:
    """Decoder status rows as (rider_id, file_name, status, rows_loaded)."""
    return status.select(
        "rider_id",
        "file_name",
        "status",
        F.when(F.col("status") == STATUS_LOADED, F.col("n_records")).otherwise(F.lit(0)).cast("bigint").alias(
            "rows_loaded"
        ),
    )


def _publish(spark: SparkSession, paths: IngestPaths, part: str) -> None:
    """Write what a staged run adds to each table; the status comes last and marks the run as finished."""
    decoded = spark.read.schema(decode.DECODED_SCHEMA).parquet(f"{paths.staged}/{part}")
    status = status_rows(decode.decoded_status(decoded))
    append_samples(decode.decoded_samples(decoded), paths.raw, part)
    loaded = status.where(F.col("status") == STATUS_LOADED)
    add_to_index(loaded.select("rider_id", "file_name", F.col("rows_loaded").alias("samples")), paths.raw, part)
    write_part(status.where(F.col("status") != STATUS_LOADED), paths.quarantine, part)
    write_part(status, paths.status, part)


def finish_stopped_runs(spark: SparkSession, paths: IngestPaths) -> list[str]:
    """Publish what earlier runs staged but did not finish; returns their ids. A stopped compaction is finished too."""
    finish_replacement(spark, paths.raw)
    finished = set(part_names(spark, paths.status))
    stopped = [part for part in part_names(spark, paths.staged) if part not in finished]
    for part in stopped:
        _publish(spark, paths, part)
    return [part.removeprefix("run_id=") for part in stopped]


def latest_statuses(spark: SparkSession, paths: IngestPaths, run_ids: list[str] | None = None) -> DataFrame:
    """Each file's status in the last run that tried it, of all runs or the given ones."""
    log = spark.read.schema(STATUS_SCHEMA).parquet(paths.status)
    log = log if run_ids is None else log.where(F.col("run_id").isin(run_ids))
    last = F.max_by(F.struct("status", "rows_loaded"), "run_id").alias("last")
    return log.groupBy("rider_id", "file_name").agg(last).select("rider_id", "file_name", "last.*")


def ingest_activity_files(
    spark: SparkSession,
    files: DataFrame,
    paths: IngestPaths,
    open_files: Callable[[DataFrame], DataFrame] | None = None,
    loaded_elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Load new files of a landing listing into the raw table.

    ``open_files`` turns listed files into files with content; by default the content
    comes from ``files`` itself. For a folder, ``manifest.open_files`` opens no file but
    the new ones. ``loaded_elsewhere`` names files that another table holds already.

    Returns the status of every new file, those of a stopped run that this one finished
    included.
    """
    stopped = finish_stopped_runs(spark, paths)
    pending = cut_lineage(files_to_load(spark, files, paths, loaded_elsewhere))
    if open_files is None:
        opened = manifest.activity_manifest(files, with_content=True).join(pending.select("path"), "path", "left_semi")
    else:
        opened = open_files(pending)
    return latest_statuses(spark, paths, [*stopped, _load(spark, decode.decode_files(opened), paths)])


def _load(spark: SparkSession, decoded: DataFrame, paths: IngestPaths) -> str:
    """Stage decoded files and publish them; returns the id of the run."""
    run_id = new_run_id()
    part = f"run_id={run_id}"
    write_part(decoded, paths.staged, part)
    _publish(spark, paths, part)
    delete_own_folder(spark, f"{paths.staged}/{part}")
    return run_id


def import_device_files(spark: SparkSession, files: DataFrame, paths: IngestPaths, loaded_elsewhere: DataFrame | None = None) -> DataFrame:
    """Load exports of head units and other apps into the raw table; returns the status of every file tried.

    Every listed file whose name isn't loaded yet is tried, whatever its name. It may lack
    sensors and hold several recordings. Each file gets a status, and those that can't be
    read go to the quarantine list and stay where they are. A rerun appends nothing.
    """
    stopped = finish_stopped_runs(spark, paths)
    listed = manifest.device_manifest(files)
    opened = _not_loaded(spark, listed, paths, loaded_elsewhere)
    return latest_statuses(spark, paths, [*stopped, _load(spark, decode.decode_files(opened, any_device=True), paths)])


def arrival_cuts(files: DataFrame, batch_bytes: int) -> list[int]:
    """Times, in microseconds, that cut a listing into arrival ranges of about ``batch_bytes`` each.

    Files that arrived within one minute stay together. The running sum goes over minutes,
    not files, and only the cuts reach the driver.
    """
    minute = F.unix_micros(F.date_trunc("minute", "modification_time")).alias("minute")
    minutes = files.where(F.col("modification_time").isNotNull()).groupBy(minute).agg(F.sum("length").alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("minute")) - F.col("bytes")
    batches = minutes.select("minute", F.floor(before / batch_bytes).alias("batch")).groupBy("batch").agg(F.min("minute").alias("start"))
    return sorted(row["start"] for row in batches.collect())[1:]


def initial_backfill_load(
    spark: SparkSession,
    files: DataFrame,
    paths: IngestPaths,
    batch_bytes: int = 64 << 30,
    open_files: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """First load of a whole archive in arrival-time batches that each commit on their own.

    Each batch is an ordinary incremental load restricted to one modification-time
    range, so resuming after a stop skips what was loaded and duplicates nothing. The
    first batch creates the raw table with its eight-column schema. Returns the latest
    status of every candidate file, whichever call loaded it.
    """
    cuts = arrival_cuts(files, batch_bytes)
    arrived = F.col("modification_time")
    for start, end in zip([None, *cuts], [*cuts, None]):
        batch = files
        if start is not None:
            batch = batch.where(arrived >= F.timestamp_micros(F.lit(start)))
        if end is not None:
            in_time = arrived < F.timestamp_micros(F.lit(end))
            batch = batch.where(in_time if start is not None else in_time | arrived.isNull())
        ingest_activity_files(spark, batch, paths, open_files)
    candidates = manifest.completed_files(manifest.activity_manifest(files)).select("rider_id", "file_name")
    return latest_statuses(spark, paths).join(candidates, ["rider_id", "file_name"], "left_semi")


def triage_files(completed: DataFrame, quarantine: str) -> DataFrame:
    """Status of every file with content; those that would not load are written to a new quarantine list."""
    status = cut_lineage(decode.decoded_status(decode.decode_files(completed)))
    status.where(F.col("status") != STATUS_LOADED).write.parquet(quarantine)
    return status


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Combine single-value aggregates into one row without a cross join."""
    tagged = reduce(
        DataFrame.unionByName,
        [p.select(F.lit(n).alias("metric"), F.col(p.columns[0]).cast("bigint").alias("value")) for p, n in zip(parts, names)],
    )
    return tagged.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names]).select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def ingest_summary(completed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """One-row account of a load before it runs.

    files_found: completed files; files_in_table: distinct loaded (rider, name), present
    or not; files_new: found files not loaded, whatever their status; rows_loaded:
    record messages of new files that load.
    """
    # The loaded names feed both a count and the anti-join: materialize them once.
    loaded = cut_lineage(manifest.loaded_files(raw)) if raw is not None else None
    new = manifest.new_files(completed, loaded) if loaded is not None else completed
    status = cut_lineage(decode.decoded_status(decode.decode_files(new)))
    parts = [
        completed.agg(F.count(F.lit(1))),
        loaded.agg(F.count(F.lit(1))) if loaded is not None else completed.limit(0).agg(F.count(F.lit(1))),
        status.agg(F.count(F.lit(1))),
        status.agg(F.sum(F.when(F.col("status") == STATUS_LOADED, F.col("n_records")).otherwise(0))),
    ]
    return _one_row(parts, ["files_found", "files_in_table", "files_new", "rows_loaded"])
