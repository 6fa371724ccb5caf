"""Named jobs over a data folder holding ``ride_samples``, ``activity_files`` and ``riders``.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. Day reports
use the most recent training date in the data (the day page's default day); period
reports use ``REPORT_YEAR``. Jobs that write tables stage them below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.functions import DEFAULT_BIRTH_YEAR
from ridewire.operators import clocks, dedupe, enrich, fitness, inventory, marts, pages, power, quality, reports, rides
from ridewire.plans import history, ingest, refresh
from ridewire.sources import decode, manifest
from ridewire.sources.tables import (
    cut_lineage,
    new_run_id,
    new_staging_dir,
    read_activity_files,
    read_ride_samples,
    read_riders,
)
from ridewire.streaming import marts_stream, rides_stream

# Year shown by the period reports.
REPORT_YEAR = 2024


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ride_samples(spark, f"{data_dir}/ride_samples.parquet")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activity_files(spark, f"{data_dir}/activity_files.parquet")


def _riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_riders(spark, f"{data_dir}/riders.parquet")


def _augmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.augment_records(_raw(spark, data_dir))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_training(_augmented(spark, data_dir))


def _riders_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rider in the raw table: a one-column scan, reduced map-side before the shuffle."""
    return _raw(spark, data_dir).select("rider_id").distinct()


def _period_augmented(spark: SparkSession, data_dir: str, year: int | None) -> DataFrame:
    """Enriched samples read through the year's instant-range prefilter (row-group skipping)."""
    return enrich.augment_records(reports.samples_for_period(_raw(spark, data_dir), year))


def _zones_from(augmented: DataFrame) -> DataFrame:
    return marts.daily_zones(enrich.hr_intensity(augmented))


def report_day(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The most recent local training date in the data: the day page's default day.

    New York's clock changes happen at 2 am, so the local date never decreases as the
    instant grows and the latest date is the date of the latest instant: a one-column
    scan instead of enriching every sample.
    """
    from ridewire.functions import local_date, to_local_timestamp

    latest = _raw(spark, data_dir).agg(F.max("timestamp").alias("t"))
    return latest.select(local_date(to_local_timestamp("t"))).first()[0]


def _day_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dt.date]:
    """Enriched samples of the report day, read through an instant-range prefilter."""
    day = report_day(spark, data_dir) or dt.date(1970, 1, 1)
    raw = reports.samples_for_day(_raw(spark, data_dir), day)
    return reports.filter_date(enrich.augment_records(raw), day), day


# ---------------------------------------------------------------------------
# Enrichment and marts
# ---------------------------------------------------------------------------


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table to a new warehouse folder and read it back."""
    return refresh.replace_table(df, new_staging_dir(df.sparkSession, "warehouse"), name)


def build_augmented_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw sample with New York local time, date, time of day and both speeds."""
    return _stored(_augmented(spark, data_dir), "augmented_data")


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily training mart per rider and local date."""
    return _stored(_training(spark, data_dir), "training")


def build_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily heart-rate zone mart per rider and local date."""
    return _stored(_zones_from(_augmented(spark, data_dir)), "zone")


def hr_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate samples as fractions of the age-predicted maximum."""
    return enrich.hr_intensity(_augmented(spark, data_dir))


def profile_daily_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mart with each rider's own time zone from the profile table."""
    riders = _riders(spark, data_dir)
    joined = enrich.with_rider_profile(_raw(spark, data_dir), riders)
    return marts.daily_training(enrich.augment_records(joined, F.col("profile_time_zone")))


def profile_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone mart with each rider's own time zone and birth year from the profile table."""
    riders = _riders(spark, data_dir)
    joined = enrich.with_rider_profile(_raw(spark, data_dir), riders)
    aug = enrich.augment_records(joined, F.col("profile_time_zone"), keep=("profile_birth_year",))
    return marts.daily_zones(enrich.hr_intensity(aug, F.col("profile_birth_year")))


def power_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily time in power zones relative to each rider's threshold power, beside heart-rate zones."""
    aug = _augmented(spark, data_dir)
    return power.daily_power_and_hr_zones(aug, _riders(spark, data_dir))


# ---------------------------------------------------------------------------
# Selectors and day reports
# ---------------------------------------------------------------------------


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched samples of the report day, every rider."""
    day_samples, _ = _day_samples(spark, data_dir)
    return day_samples


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's training dates, newest first."""
    return reports.available_dates(_augmented(spark, data_dir))


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's training years, newest first."""
    return reports.available_years(_augmented(spark, data_dir))


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's most recent training date."""
    return reports.latest_session(_augmented(spark, data_dir))


def year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period selector labels per rider."""
    aug = _augmented(spark, data_dir)
    return reports.year_options(aug, aug.select("rider_id").distinct())


def sessions_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mart, each rider's sessions newest first."""
    return reports.sessions_newest_first(_training(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session figures of the report day per rider."""
    day_samples, day = _day_samples(spark, data_dir)
    return reports.session_metrics(marts.daily_training(day_samples), day)


def session_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second series of the report day per rider, oldest first."""
    day_samples, day = _day_samples(spark, data_dir)
    return reports.session_timeseries(day_samples, day)


def session_hr_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart rate and power of the report day with the age-predicted maximum line."""
    day_samples, day = _day_samples(spark, data_dir)
    return reports.session_hr_chart(day_samples, day, DEFAULT_BIRTH_YEAR)


def session_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shares of the report day per rider, five rows on a 0-1 scale."""
    day_samples, day = _day_samples(spark, data_dir)
    return reports.session_zone_distribution(_zones_from(day_samples), day)


def training_details_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day page labels of the report day per rider."""
    day_samples, day = _day_samples(spark, data_dir)
    metrics = reports.session_metrics(marts.daily_training(day_samples), day)
    zones = reports.session_zone_distribution(_zones_from(day_samples), day)
    return pages.training_details_page(metrics, zones)


# ---------------------------------------------------------------------------
# Period reports
# ---------------------------------------------------------------------------


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mart rows of the report year."""
    raw = reports.samples_for_period(_raw(spark, data_dir), REPORT_YEAR)
    return reports.filter_year(marts.daily_training(enrich.augment_records(raw)), REPORT_YEAR)


def training_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training totals of the report year per rider."""
    training = marts.daily_training(_period_augmented(spark, data_dir, REPORT_YEAR))
    return reports.training_totals(training, _riders_present(spark, data_dir), REPORT_YEAR)


def performance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance figures of the report year per rider."""
    aug = _period_augmented(spark, data_dir, REPORT_YEAR)
    return reports.performance_totals(aug, _riders_present(spark, data_dir), REPORT_YEAR)


def period_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shares of the report year per rider, five rows on a 0-100 scale."""
    zones = _zones_from(_period_augmented(spark, data_dir, REPORT_YEAR))
    return reports.period_zone_distribution(zones, _riders_present(spark, data_dir), REPORT_YEAR)


def global_statistics_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period page labels of the report year per rider, from one daily rollup of the year's samples."""
    rollup = marts.daily_rollup(_period_augmented(spark, data_dir, REPORT_YEAR))
    summary = reports.period_summary(rollup, REPORT_YEAR, riders=_riders_present(spark, data_dir))
    return pages.global_statistics_page_from_summary(summary)


def rider_all_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals, performance figures and latest date per rider."""
    return reports.rider_summary(marts.daily_rollup(_augmented(spark, data_dir)))


def rider_yearly_training_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training totals for every rider and year."""
    return reports.yearly_training_totals(_training(spark, data_dir))


def rider_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance figures for every rider and year."""
    return reports.yearly_performance(_augmented(spark, data_dir))


def rider_yearly_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shares for every rider and year with zone data."""
    return reports.yearly_zone_distribution(_zones_from(_augmented(spark, data_dir)))


def power_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's best mean power over five seconds to an hour, and when it was ridden."""
    return fitness.power_duration_curve(_raw(spark, data_dir))


def fitness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's daily training load with fitness and fatigue, from the stored zone table."""
    return fitness.fitness_trend(build_zone_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Data checks and inventories
# ---------------------------------------------------------------------------


def _derived(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    aug = _augmented(spark, data_dir)
    # Stored once: both marts and several checks read it.
    rollup = cut_lineage(marts.daily_rollup(aug))
    return aug, marts.training_from_rollup(rollup), marts.zones_from_rollup(rollup)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the eight declared not-null columns."""
    return quality.check_not_null(*_derived(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values behind the three per-rider uniqueness rules."""
    return quality.check_unique(*_derived(spark, data_dir))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven data tests with failure counts; the report is stored under the id of the run."""
    report = quality.run_data_tests(*_derived(spark, data_dir))
    return refresh.store_report(report, new_staging_dir(spark, "data-tests"), new_run_id())


def loaded_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: samples, distinct and null timestamps, time range."""
    return inventory.loaded_file_inventory(_raw(spark, data_dir))


def renamed_copy_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded files whose samples equal another loaded file's of the same rider."""
    return inventory.renamed_copy_loads(_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Landing folder
# ---------------------------------------------------------------------------


def _completed(spark: SparkSession, data_dir: str, with_content: bool = False) -> DataFrame:
    return manifest.completed_files(manifest.activity_manifest(_files(spark, data_dir), with_content))


def list_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity files directly inside a rider folder, with size and time."""
    return manifest.activity_manifest(_files(spark, data_dir)).select(
        "rider_id", "file_name", "path", "length", "modification_time"
    )


def completed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest without each rider's in-progress file."""
    return _completed(spark, data_dir).select("rider_id", "file_name", "path")


def loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (rider, file name) already in the raw table."""
    return manifest.loaded_files(_raw(spark, data_dir))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed files not yet loaded."""
    loaded = manifest.loaded_files(_raw(spark, data_dir))
    return manifest.new_files(_completed(spark, data_dir), loaded).select("rider_id", "file_name", "path")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows of every completed file that decodes cleanly."""
    return decode.decoded_samples(decode.decode_files(_completed(spark, data_dir, with_content=True)))


def decode_real_device_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows with the source path, also of files that lack sensors or hold several recordings.

    ``ingest.import_device_files`` loads such files into the raw table.
    """
    decoded = decode.decode_files(_completed(spark, data_dir, with_content=True), any_device=True)
    return decoded.where(F.col("status").isNull()).select("path", *decode.decoded_samples(decoded).columns)


def triage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each completed file: loaded, empty, corrupt or error; the last three go to a quarantine list."""
    return ingest.triage_files(_completed(spark, data_dir, with_content=True), new_staging_dir(spark, "quarantine"))


def duplicate_content_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed files whose bytes equal another file's."""
    return inventory.duplicate_content_files(_completed(spark, data_dir, with_content=True))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row account of what a load over the folder would do."""
    return ingest.ingest_summary(_completed(spark, data_dir, with_content=True), _raw(spark, data_dir))


def late_file_affected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider-days that a load of the folder changes, with whether each existed."""
    return refresh.affected_days(_completed(spark, data_dir, with_content=True), _raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Jobs that write tables
# ---------------------------------------------------------------------------


def rebuild_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched table and both marts into a fresh warehouse; report row counts."""
    warehouse = new_staging_dir(spark, "warehouse")
    return refresh.rebuild_derived_tables(spark, _raw(spark, data_dir), warehouse)


def upsert_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts over the raw table, then the rider-days a load of the folder changes merged in."""
    warehouse = new_staging_dir(spark, "warehouse")
    completed = _completed(spark, data_dir, with_content=True)
    return refresh.upsert_daily_marts(spark, completed, _raw(spark, data_dir), warehouse)


def initial_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the whole landing folder into a new raw table, in arrival-time batches."""
    root = new_staging_dir(spark, "backfill")
    paths = ingest.IngestPaths(raw=f"{root}/ride_samples", status=f"{root}/load_status",
                               quarantine=f"{root}/quarantine")
    return ingest.initial_backfill_load(spark, _files(spark, data_dir), paths)


def publish_period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the derived tables, then publish the period page's figures for every rider and period from them."""
    warehouse = new_staging_dir(spark, "warehouse")
    refresh.rebuild_derived_tables(spark, _raw(spark, data_dir), warehouse)
    return refresh.publish_period_statistics(spark, warehouse)


def deduplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sample table in which rides loaded twice or under two names count once; the raw table stays as it is."""
    return refresh.replace_plain_table(dedupe.deduplicate_samples(_raw(spark, data_dir)), new_staging_dir(spark, "warehouse"), "unique_samples")


def file_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt of every daily load to read a file, replayed over the landing folder and stored as a log."""
    log = f"{new_staging_dir(spark, 'load-history')}/log"
    return history.replay_daily_loads(_completed(spark, data_dir, with_content=True), manifest.loaded_files(_raw(spark, data_dir)), log)


def _samples_of_all_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table and the samples of device files that it doesn't hold yet."""
    raw = _raw(spark, data_dir)
    exports = manifest.device_manifest(read_activity_files(spark, f"{data_dir}/device_files.parquet"))
    decoded = decode.decode_files(manifest.new_files(exports, manifest.loaded_files(raw)), any_device=True)
    return raw.unionByName(cut_lineage(decode.decoded_samples(decoded)))


def build_ride_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row for each ride of any device: told apart by pauses, not by dates."""
    table = rides.ride_table(_samples_of_all_devices(spark, data_dir))
    return refresh.replace_plain_table(table, new_staging_dir(spark, "warehouse"), "rides")


def ride_training_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized power, intensity and training stress of each ride of any device."""
    return rides.ride_training_stress(_samples_of_all_devices(spark, data_dir), _riders(spark, data_dir))


def repair_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sample table with true times for samples from before the clock was set, and a list of files without any."""
    raw, warehouse = _raw(spark, data_dir), new_staging_dir(spark, "warehouse")
    shifts = cut_lineage(clocks.clock_shifts(raw))
    unrepaired = shifts.where("shift is null").select("rider_id", "file_name")
    refresh.replace_plain_table(unrepaired, warehouse, "files_without_true_time")
    return refresh.replace_plain_table(clocks.repair_device_clocks(raw, shifts), warehouse, "repaired_samples")


def stream_ride_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride table kept current while the raw table arrives as a stream."""
    root = new_staging_dir(spark, "stream-rides")
    samples = marts_stream.raw_sample_stream(spark, f"{data_dir}/ride_samples.parquet")
    rides_stream.stream_rides(spark, samples, root).awaitTermination()
    return rides_stream.read_rides(spark, root)


def _stream_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    root = new_staging_dir(spark, "stream-marts")
    samples = marts_stream.raw_sample_stream(spark, f"{data_dir}/ride_samples.parquet")
    query = marts_stream.stream_daily_marts(spark, samples, f"{root}/training", f"{root}/zone", f"{root}/checkpoint")
    query.awaitTermination()
    return refresh.read_mart(spark, f"{root}/{mart}")


def stream_daily_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mart maintained by a streaming aggregation over the raw table."""
    return _stream_mart(spark, data_dir, "training")


def stream_daily_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone mart maintained by a streaming aggregation over the raw table."""
    return _stream_mart(spark, data_dir, "zone")


def weekly_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider and ISO week: sessions, distance, duration and heart-rate zone seconds."""
    return reports.weekly_training_load(marts.daily_rollup(_augmented(spark, data_dir)))
