"""Rebuilding and refreshing the derived tables.

Derived tables are Parquet folders below a warehouse folder: ``augmented_data``,
``training`` and ``zone``. The two marts are partitioned by ``month`` (``yyyy-MM`` of
the local date, ``none`` for samples without a timestamp) so an incremental refresh
rewrites only the months it touches, with dynamic partition overwrite, and leaves
every other file as it is.

A full rebuild writes a new set of tables, ``tables-<id>``, under a name that readers skip
and makes it visible by one rename. So a rebuild that fails or is killed leaves the previous
tables as they were, and no reader sees old and new ones mixed. A set may hold one table
only; readers take each table from the newest set that has it. Earlier sets stay as rollback
copies, to be pruned by your own retention rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.operators import enrich, marts, quality, reports
from ridewire.sources import decode
from ridewire.sources.tables import (
    cut_lineage,
    hidden_folder,
    new_run_id,
    new_staging_dir,
    part_names,
    publish_folder,
    table_exists,
)

DERIVED_TABLES = ("augmented_data", "training", "zone")

MONTH_COLUMN = "month"


def month_of(date: Column | str) -> Column:
    """Partition value of a mart row: ``yyyy-MM`` of its date, ``none`` without a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.coalesce(F.substring(d.cast("string"), 1, 7), F.lit("none"))


def write_mart(df: DataFrame, path: str) -> None:
    """Write a mart partitioned by month.

    The rebalance hint lets AQE gather each month's rows into few tasks, splitting
    large months and merging small ones, so a month is a handful of files rather than
    one file per writing task.
    """
    with_month = df.withColumn(MONTH_COLUMN, month_of("date")).hint("rebalance", MONTH_COLUMN)
    with_month.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path)


def write_enriched(aug: DataFrame, path: str) -> None:
    """Write the enriched sample table partitioned by month, each file sorted by rider and time.

    No shuffle: every task writes the months its rows fall in (load order keeps that to
    a few), and the local sort gives tight per-row-group statistics on rider and time.
    """
    with_month = aug.withColumn(MONTH_COLUMN, month_of("date"))
    with_month.sortWithinPartitions(MONTH_COLUMN, "rider_id", "local_timestamp").write.mode("overwrite").partitionBy(
        MONTH_COLUMN
    ).parquet(path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """A stored derived table without its month partition column."""
    return spark.read.parquet(path).drop(MONTH_COLUMN)


def store_tables(spark: SparkSession, warehouse: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder with tables and publish them together; returns their folder."""
    hidden, final = hidden_folder(warehouse), f"{warehouse}/tables-{new_run_id()}"
    write(hidden)
    publish_folder(spark, hidden, final)
    return final


def table_path(spark: SparkSession, warehouse: str, name: str) -> str | None:
    """Where the current version of a derived table lies; None if there is none."""
    for tables in reversed(part_names(spark, warehouse)):
        if tables.startswith("tables-") and table_exists(spark, f"{warehouse}/{tables}/{name}"):
            return f"{warehouse}/{tables}/{name}"
    return None


def replace_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace one derived table in full; returns the stored table."""
    write = write_enriched if name == "augmented_data" else write_mart
    folder = store_tables(df.sparkSession, warehouse, lambda folder: write(df, f"{folder}/{name}"))
    return read_mart(df.sparkSession, f"{folder}/{name}")


def replace_plain_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace a table that has no months, such as a report, in full; returns the stored table."""
    folder = store_tables(df.sparkSession, warehouse, lambda folder: df.write.parquet(f"{folder}/{name}"))
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def publish_period_statistics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store the period page's figures for every rider and period, read from the stored derived tables."""
    return replace_plain_table(reports.period_statistics(*read_derived(spark, warehouse)), warehouse, "period_statistics")


def rebuild_derived_tables(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """Replace ``augmented_data``, then ``training`` and ``zone`` built from it; report row counts.

    The marts read the freshly written enriched table, not the raw plan, so the three
    tables agree even if the raw table changes during the rebuild.
    """

    def write(folder: str) -> None:
        write_enriched(enrich.augment_records(raw), f"{folder}/augmented_data")
        # One aggregation of the enriched table into rider-days feeds both marts.
        rollup = cut_lineage(marts.daily_rollup(read_mart(spark, f"{folder}/augmented_data")))
        write_mart(marts.training_from_rollup(rollup), f"{folder}/training")
        write_mart(marts.zones_from_rollup(rollup), f"{folder}/zone")

    folder = store_tables(spark, warehouse, write)
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in DERIVED_TABLES]
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")


def read_derived(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stored derived tables."""
    paths = {name: table_path(spark, warehouse, name) for name in DERIVED_TABLES}
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise FileNotFoundError(f"no table {', '.join(missing)} in {warehouse}")
    augmented, training, zone = (read_mart(spark, path) for path in paths.values())
    return augmented, training, zone


def new_loaded_samples(completed: DataFrame, raw: DataFrame | None) -> DataFrame:
    """Samples a load would append: records of not-yet-loaded files that decode as loaded."""
    from ridewire.sources import manifest

    new = manifest.new_files(completed, manifest.loaded_files(raw)) if raw is not None else completed
    return decode.decoded_samples(decode.decode_files(new))


def affected_days(completed: DataFrame, raw: DataFrame) -> DataFrame:
    """Rider-days that a load changes: new_samples per (rider, local date) and whether the
    raw table already had a sample of that rider on that date (null dates included).

    The stored samples are first cut down to the affected rider-days with a null-safe
    semi-join, whose small side AQE broadcasts, so only matching rows are shuffled for
    the distinct.
    """
    fresh = enrich.augment_records(new_loaded_samples(completed, raw))
    # One row a rider-day, used twice below: stored once, so the files are decoded once.
    days = cut_lineage(fresh.groupBy("rider_id", "date").agg(F.count(F.lit(1)).alias("new_samples")))
    stored = enrich.augment_records(raw).select("rider_id", "date")
    keys = days.select(F.col("rider_id").alias("_k_rider"), F.col("date").alias("_k_date"))
    hit_cond = (stored["rider_id"] == keys["_k_rider"]) & stored["date"].eqNullSafe(keys["_k_date"])
    existing = stored.join(keys, hit_cond, "left_semi").distinct().withColumn("_hit", F.lit(True))
    cond = (days["rider_id"] == existing["rider_id"]) & days["date"].eqNullSafe(existing["date"])
    joined = days.join(existing, cond, "left")
    return joined.select(
        days["rider_id"], days["date"], days["new_samples"], F.coalesce(existing["_hit"], F.lit(False)).alias("existed")
    )


def _recompute(raw_aug: DataFrame, fresh_aug: DataFrame, keys: DataFrame) -> DataFrame:
    """Enriched samples of the affected rider-days: stored ones plus the new ones."""
    cond = ["rider_id", "date"]
    old = raw_aug.join(keys.where(F.col("date").isNotNull()), cond, "left_semi")
    old_null = raw_aug.where(F.col("date").isNull()).join(
        keys.where(F.col("date").isNull()).select("rider_id"), "rider_id", "left_semi"
    )
    return old.unionByName(old_null).unionByName(fresh_aug)


def merge_months(spark: SparkSession, stored_path: str, recomputed: DataFrame, keys: DataFrame,
                  staging: str) -> None:
    """Replace affected rider-days in a month-partitioned mart, rewriting only affected months."""
    months = keys.select(month_of("date").alias(MONTH_COLUMN)).distinct()
    stored = spark.read.parquet(stored_path)
    in_months = stored.join(months, MONTH_COLUMN, "left_semi")
    cond = (in_months["rider_id"] == keys["rider_id"]) & in_months["date"].eqNullSafe(keys["date"])
    kept = in_months.join(keys, cond, "left_anti")
    merged = kept.unionByName(recomputed.withColumn(MONTH_COLUMN, month_of("date")))
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging).hint("rebalance", MONTH_COLUMN)
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH_COLUMN).parquet(stored_path)


def upsert_daily_marts(spark: SparkSession, completed: DataFrame, raw: DataFrame, warehouse: str) -> DataFrame:
    """Merge the rider-days that a load changes into the stored training and zone marts.

    Marts missing from ``warehouse`` are first built over ``raw``. Only rider-days that
    gain samples are recomputed, from their stored samples plus the new ones, and only
    the months holding them are rewritten. Returns the resulting training mart, equal
    to a full rebuild over raw plus new samples. With no new files nothing changes.
    """
    raw_aug = enrich.augment_records(raw)
    train_path, zone_path = (table_path(spark, warehouse, name) for name in ("training", "zone"))
    if train_path is None or zone_path is None:

        def write(folder: str) -> None:
            rollup = cut_lineage(marts.daily_rollup(raw_aug))
            write_mart(marts.training_from_rollup(rollup), f"{folder}/training")
            write_mart(marts.zones_from_rollup(rollup), f"{folder}/zone")

        folder = store_tables(spark, warehouse, write)
        train_path, zone_path = f"{folder}/training", f"{folder}/zone"
    staging = new_staging_dir(spark, "upsert")
    new_loaded_samples(completed, raw).write.mode("overwrite").parquet(f"{staging}/new_samples")
    fresh_aug = enrich.augment_records(spark.read.parquet(f"{staging}/new_samples"))
    fresh_aug.select("rider_id", "date").distinct().write.mode("overwrite").parquet(f"{staging}/keys")
    keys = spark.read.parquet(f"{staging}/keys")
    if keys.limit(1).count() > 0:
        # The affected rider-days are aggregated once; both marts come from that rollup.
        marts.daily_rollup(_recompute(raw_aug, fresh_aug, keys)).write.mode("overwrite").parquet(
            f"{staging}/rollup"
        )
        rollup = spark.read.parquet(f"{staging}/rollup")
        merge_months(spark, train_path, marts.training_from_rollup(rollup), keys, f"{staging}/training")
        zone_keys = keys.where(F.col("date").isNotNull())
        merge_months(spark, zone_path, marts.zones_from_rollup(rollup), zone_keys, f"{staging}/zone")
    return read_mart(spark, train_path)


def run_data_tests_on(spark: SparkSession, warehouse: str, report_path: str, run_id: str) -> DataFrame:
    """Run the eleven data tests on the stored derived tables and append the report."""
    return store_report(quality.run_data_tests(*read_derived(spark, warehouse)), report_path, run_id)


def store_report(report: DataFrame, report_path: str, run_id: str) -> DataFrame:
    """Append a test report under the id of its run; returns it as stored."""
    report.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(report_path)
    stored = report.sparkSession.read.parquet(report_path)
    return stored.where(F.col("run_id") == run_id).drop("run_id")
