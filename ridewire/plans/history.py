"""The log of past daily loads: which run tried which file, and how that ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.functions import to_local_timestamp
from ridewire.plans.ingest import status_rows
from ridewire.sources import decode, manifest
from ridewire.sources.fit import STATUS_ERROR
from ridewire.sources.tables import cut_lineage, table_exists

# Local time of the daily load.
RUN_HOUR = 17


def first_run(modified: Column | str) -> Column:
    """Date of the first daily load at or after a time."""
    after_midnight = F.make_dt_interval(hours=F.lit(24 - RUN_HOUR), secs=F.lit(-0.000001))
    return (to_local_timestamp(modified) + after_midnight).cast("date")


def replay_daily_loads(completed: DataFrame, loaded: DataFrame, log: str) -> DataFrame:
    """One row for each file that a daily load tries, appended to the table ``log``; returns the whole log.

    ``completed`` lists files with content and ``loaded`` the names in the raw table before
    the first run. A file is tried in the first run after it arrives; files with errors are
    tried again in every later run, up to the last one in which a new file arrives. The
    columns are run_id (the run's local date), rider_id, file_name, status, rows_loaded and attempt.

    Only runs later than those in the log are appended, so its rows never change. Each file is
    decoded once, however often it is tried.
    """
    spark = completed.sparkSession
    new = manifest.new_files(completed, loaded)
    statuses = status_rows(decode.decoded_status(decode.decode_files(new)))
    arrivals = new.select("rider_id", "file_name", first_run("modification_time").alias("arrived"))
    tried = cut_lineage(arrivals.join(statuses, ["rider_id", "file_name"]))
    last = tried.agg(F.max("arrived")).first()[0]
    logged = spark.read.parquet(log).agg(F.max("run_id")).first()[0] if table_exists(spark, log) else None
    until = F.when(F.col("status") == STATUS_ERROR, F.lit(last)).otherwise(F.col("arrived"))
    runs = tried.select("*", F.explode(F.sequence("arrived", until)).alias("run_id"))
    attempt = (F.datediff("run_id", "arrived") + 1).cast("long").alias("attempt")
    rows = runs.select("run_id", "rider_id", "file_name", "status", "rows_loaded", attempt)
    rows = rows if logged is None else rows.where(F.col("run_id") > F.lit(logged))
    rows.write.mode("append").parquet(log)
    return spark.read.parquet(log)
