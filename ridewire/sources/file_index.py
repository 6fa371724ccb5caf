"""Index of loaded files: the names in the raw sample table, so that a load needn't read samples.

The index is a small table beside the raw one. For each part of the raw table it has a part
of the same name, with one row per file and its number of samples. Loads write both; where
a part has none, because the index was lost or the samples came by another way, it is
counted from the samples of that part alone. So the index can be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.sources.tables import loose_files, part_names, read_ride_samples, write_part

INDEX_SCHEMA = "rider_id BIGINT, file_name STRING, samples BIGINT"


def index_path(raw: str) -> str:
    """Where the index of a raw table lies."""
    return f"{raw.rstrip('/')}-files"


def add_to_index(counts: DataFrame, raw: str, part: str) -> None:
    """Write what a load added to a part of the raw table: rider_id, file_name and samples of each file."""
    write_part(counts.select("rider_id", "file_name", F.col("samples").cast("bigint")), index_path(raw), part)


def loaded_file_index(spark: SparkSession, raw: str) -> DataFrame:
    """(rider_id, file_name, samples) for every file of the raw table; a file that several loads added has several rows.

    Samples are read only for parts that the index lacks. Files that lie in the table's own
    folder make up one part, which is counted anew when they change.
    """
    present = {part: f"{raw}/{part}" for part in part_names(spark, raw)}
    loose, path = loose_files(spark, raw)
    if loose:
        present[f"loose-{loose}"] = path
    indexed = set(part_names(spark, index_path(raw)))
    for part in present.keys() - indexed:
        samples = read_ride_samples(spark, present[part]).where("file_name is not null")
        add_to_index(samples.groupBy("rider_id", "file_name").agg(F.count(F.lit(1)).alias("samples")), raw, part)
    if not present:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(*[f"{index_path(raw)}/{part}" for part in sorted(present)])
