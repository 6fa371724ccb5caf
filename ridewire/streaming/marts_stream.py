"""Daily marts kept current from a stream of raw samples.

The raw sample table is read as a file stream; each micro-batch updates a streaming
aggregation keyed by (rider, local date) whose state lives in the query checkpoint,
so a stop and restart resumes with the same state. No watermark is set: late samples
for old dates update those dates and nothing is dropped for lateness, at the cost of
keeping one aggregate buffer per rider-day in the state store.

Each trigger emits only the rider-days whose aggregates changed (update mode). Both
marts are projections of those rollup rows and are merged into their stored tables,
which are partitioned by month: only the months holding
changed rider-days are rewritten, with dynamic partition overwrite from a staged copy,
and every other file stays as it is. A replayed micro-batch merges the same rows again,
which leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewire.operators import enrich, marts
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA, is_single_file, table_exists


def raw_sample_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw sample table as a file stream; ``table`` is a folder of Parquet files or a single one."""
    reader = spark.readStream.schema(RAW_SAMPLES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, table):  # Spark streams folders only
        table, name = table.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(table)


def stream_daily_marts(spark: SparkSession, samples: DataFrame, training_path: str, zone_path: str,
                       checkpoint: str, available_now: bool = True):
    """Start one streaming query that keeps both daily marts current.

    A single streaming aggregation keeps the rider-day rollup (``marts.daily_rollup``)
    in its state store; each micro-batch's changed rider-days become training rows and,
    where they have heart rate, zone rows, merged into the month-partitioned marts at
    ``training_path`` and ``zone_path``. One read of the stream and one state store serve
    both marts. With ``available_now`` the query processes what has arrived and stops.
    Read the results with ``refresh.read_mart``. Returns the ``StreamingQuery``.
    """
    from ridewire.plans import refresh

    rollup = marts.daily_rollup(enrich.augment_records(samples))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staging = f"{checkpoint}/merge/batch-{batch_id}"
        batch.write.mode("overwrite").parquet(f"{staging}/changed")
        changed = spark.read.parquet(f"{staging}/changed")
        for rows, path, name in (
            (marts.training_from_rollup(changed), training_path, "training"),
            (marts.zones_from_rollup(changed), zone_path, "zone"),
        ):
            if not table_exists(spark, path):
                refresh.write_mart(rows, path)
            else:
                keys = rows.select("rider_id", "date")
                refresh.merge_months(spark, path, rows, keys, f"{staging}/{name}")

    writer = rollup.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
