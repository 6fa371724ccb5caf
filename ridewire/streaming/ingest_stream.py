"""Activity-file ingest as a file stream.

Arriving files (binary file rows) pass the same manifest rules as the batch load; each
micro-batch is compared with the names already loaded when the stream started, decoded
in parallel and written: samples of loaded files to the stream's own output
table, one status row per file to a status table. Each micro-batch writes below
``batch_id=N`` folders with overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it; the file source's checkpoint makes sure every
file is processed exactly once and none is skipped. Files are not retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.plans.ingest import STATUS_COLUMNS, status_rows
from ridewire.sources import decode, manifest
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA, delete_own_folder, new_staging_dir


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream load writes."""

    samples: str  # the stream's own sample table
    status: str  # one row per processed file
    checkpoint: str


def stream_ingest(spark: SparkSession, arrivals: DataFrame, loaded: DataFrame, paths: StreamPaths,
                  available_now: bool = True):
    """Start the ingest stream over ``arrivals`` (a streaming binary file listing).

    ``loaded`` holds (rider_id, file_name) loaded before the stream starts. It is
    written once to a staging table, so each micro-batch joins a small stored table
    instead of re-deriving the names from the raw samples. Returns the ``StreamingQuery``.
    """
    staged = new_staging_dir(spark, "loaded-names")
    loaded.select("rider_id", "file_name").write.parquet(staged)
    loaded = spark.read.parquet(staged)
    completed = manifest.completed_files(manifest.activity_manifest(arrivals, with_content=True))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Inside the micro-batch the arrivals are a static frame, so the load's own plan
        # applies: loaded names cut to the batch's names, then a small anti-join.
        # Staged in the shared folder, so a lost executor loses no decoded file.
        staging = new_staging_dir(spark, "stream-batch")
        decode.decode_files(manifest.new_files(batch, loaded)).write.parquet(staging)
        decoded = spark.read.schema(decode.DECODED_SCHEMA).parquet(staging)
        samples = decode.decoded_samples(decoded).select(
            *[F.col(f.name).cast(f.dataType) for f in RAW_SAMPLES_SCHEMA.fields]
        )
        samples.write.mode("overwrite").parquet(f"{paths.samples}/batch_id={batch_id}")
        status_rows(decode.decoded_status(decoded)).write.mode("overwrite").parquet(f"{paths.status}/batch_id={batch_id}")
        delete_own_folder(spark, staging)

    writer = completed.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Status rows of every file the stream has processed."""
    return spark.read.parquet(paths.status).select(*STATUS_COLUMNS)


def read_stream_samples(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Samples the stream has appended, in the raw table's layout."""
    return spark.read.parquet(paths.samples).select(*RAW_SAMPLES_SCHEMA.fieldNames())
