"""The ride table kept current from a stream of raw samples that never ends.

The stream itself keeps no state. Each micro-batch adds its samples to a store, partitioned
by month, and works out anew the days of riders that they touch: a sample near midnight can
change how the day before or after is cut into rides. The results go to a log of ride parts,
where the latest batch counts for each day of a rider, and the ride table is made from that.
So a sample can arrive years late, in any order and any number of times.

Every step writes a folder named for its batch, whole or not at all. A batch that is run
again after a stop finds what it wrote and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewire.operators.rides import DAY_SECONDS, ride_parts, rides_from_parts
from ridewire.plans import refresh
from ridewire.sources.tables import hidden_folder, publish_folder, table_exists


def _month() -> Column:
    """``yyyy-MM`` of the column ``day``, which counts days since 1970 in UTC."""
    return F.substring(F.date_from_unix_date(F.col("day").cast("int")).cast("string"), 1, 7).alias("month")


def _around(days: DataFrame) -> DataFrame:
    """Days of riders and those before and after them."""
    return days.select("rider_id", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)).alias("day")).distinct()


def _of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    wanted = days.select(F.col("rider_id").alias("of_rider"), F.col("day").alias("of_day"))
    return rows.join(wanted, F.col("rider_id").eqNullSafe(F.col("of_rider")) & (F.col("day") == F.col("of_day")), "left_semi")


def _update(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    part = f"batch={batch_id}"
    if not table_exists(spark, f"{root}/samples/{part}"):
        hidden = hidden_folder(f"{root}/samples")
        known = batch.where("timestamp is not null").withColumn("day", F.floor(F.unix_seconds("timestamp") / DAY_SECONDS)).withColumn("month", _month())
        known.write.partitionBy("month").parquet(hidden)
        publish_folder(spark, hidden, f"{root}/samples/{part}")
    added = spark.read.schema("rider_id BIGINT, day BIGINT, month STRING").parquet(f"{root}/samples/{part}")
    touched = _around(added.select("rider_id", "day").distinct())
    if not table_exists(spark, f"{root}/parts/{part}"):
        needed = _around(touched)
        stored = spark.read.option("basePath", f"{root}/samples").parquet(f"{root}/samples")
        in_months = stored.where(F.col("batch") <= batch_id).join(needed.select(_month()).distinct(), "month", "left_semi")
        parts = _of_days(ride_parts(_of_days(in_months, needed)), touched)
        hidden = hidden_folder(f"{root}/parts")
        parts.write.parquet(hidden)
        publish_folder(spark, hidden, f"{root}/parts/{part}")
    log = spark.read.option("basePath", f"{root}/parts").parquet(f"{root}/parts")
    latest = log.withColumn("latest", F.max("batch").over(Window.partitionBy("rider_id", "day"))).where("batch = latest")
    refresh.replace_plain_table(rides_from_parts(latest), f"{root}/warehouse", "rides")


def stream_rides(spark: SparkSession, samples: DataFrame, root: str, available_now: bool = True):
    """Start a query that keeps the ride table below ``root`` current; returns the ``StreamingQuery``.

    With ``available_now`` it processes what has arrived and stops. ``root`` also holds the
    checkpoint, so a query started there again goes on where the last one stopped.
    """
    writer = samples.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: _update(batch, batch_id, root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_rides(spark: SparkSession, root: str) -> DataFrame:
    """The current ride table of ``stream_rides``."""
    path = refresh.table_path(spark, f"{root}/warehouse", "rides")
    if path is None:
        raise FileNotFoundError(f"no ride table in {root}")
    return spark.read.parquet(path)
