"""Landing-folder manifest: which activity files exist, which are complete, which are new.

A manifest row is (rider_id, file_name, path, length, modification_time[, content]).
File identity is (rider_id, file_name): names compare exactly, so a renamed copy is a
new file and an edited file under a loaded name is not.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.functions import IN_PROGRESS_NAME, file_basename, is_activity_candidate, rider_from_path


# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# Most files that one micro-batch of a stream takes.
STREAM_FILES_PER_BATCH = 10_000


def read_landing_folder(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Read ``<root>/rider_id=N/...`` as a binary file source, in the listing's column layout.

    Recursive lookup keeps partition inference away from odd subfolders such as
    ``archive/``; the rider folder is parsed from the path and ``activity_manifest``
    keeps only files directly inside a rider folder. The source skips names starting
    with ``_`` or ``.``, as Spark's file sources do.

    The binary file source yields no row for a zero-byte file. In batch mode those
    files are recovered from the source's own listing (held by Spark's file index on
    the driver), so a load can report them; only their paths travel, never content.
    """
    reader = spark.read
    if streaming:
        reader = spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFilesPerTrigger", str(STREAM_FILES_PER_BATCH))
    df = reader.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listed = df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    if not streaming:
        listed = listed.unionByName(_zero_byte_files(spark, df))
    return listed.withColumn("rider_id", rider_from_path("path"))


def _zero_byte_files(spark: SparkSession, binary: DataFrame) -> DataFrame:
    """Files in the source's listing that produced no row: the zero-byte ones."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    uris = binary.inputFiles()
    paths = [str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(u)).toString()) for u in uris]
    listing = spark.createDataFrame([(p,) for p in paths], "path STRING")
    missing = [r["path"] for r in listing.join(binary.select("path"), "path", "left_anti").collect()]
    rows = []
    for p in missing:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        status = hp.getFileSystem(conf).getFileStatus(hp)
        modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc)
        rows.append((p, modified, int(status.getLen()), b""))
    return spark.createDataFrame(
        rows, "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
    )


def open_files(pending: DataFrame) -> DataFrame:
    """Files of a manifest with their content. No other file of the folder is opened.

    Their paths pass through the driver, as for any read of named files, so load a large
    archive in batches. Names may hold characters that stand for patterns in paths.
    """
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", row["path"]) for row in pending.where("length > 0").select("path").collect()]
    opened = pending.where("length = 0").withColumn("content", F.lit(b""))
    if paths:
        read = pending.sparkSession.read.format("binaryFile").load(paths)
        read = read.withColumnRenamed("modificationTime", "modification_time").withColumn("rider_id", rider_from_path("path"))
        opened = opened.unionByName(activity_manifest(read, with_content=True))
    return opened


def activity_manifest(files: DataFrame, with_content: bool = False) -> DataFrame:
    """Every ``.fit`` file (any letter case) directly inside a rider folder; zero-byte files included."""
    cols = ["rider_id", file_basename("path").alias("file_name"), "path", "length", "modification_time"]
    if with_content:
        cols.append("content")
    return files.where(is_activity_candidate("path")).select(*cols)


def device_manifest(files: DataFrame) -> DataFrame:
    """Every listed file with its content: exports may bear any name."""
    return files.select("rider_id", file_basename("path").alias("file_name"), "path", "length", "modification_time", "content")


def completed_files(manifest: DataFrame, in_progress_name: str = IN_PROGRESS_NAME) -> DataFrame:
    """The manifest without the ride still being recorded (exact, case-sensitive name)."""
    return manifest.where(F.col("file_name") != F.lit(in_progress_name))


def loaded_files(samples: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Distinct (rider, file_name) already in the raw sample table; null names excluded.

    Map-side partial aggregation reduces each task to its distinct names before the
    shuffle, so repeated loads of the same file cost one row per task.
    """
    return samples.where(F.col("file_name").isNotNull()).select(*keys, "file_name").distinct()


def new_files(completed: DataFrame, loaded: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Completed files whose (rider, name) is not loaded yet, by exact name.

    The loaded names are first cut down to those of the listed files (a semi-join whose
    small side is the listing's names; Spark pushes it below the distinct over the raw
    table), and the listing is then anti-joined with that small set. File bytes thus
    never cross a shuffle, and the raw table's names are streamed past a broadcast
    listing whenever AQE measures the listing under the broadcast threshold.
    """
    on = [*keys, "file_name"]
    listed = completed.select(*on)
    already = loaded.join(listed, on, "left_semi")
    return completed.join(already, on, "left_anti")
