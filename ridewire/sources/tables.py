"""Schemas and readers for the stored tables.

All tables are Parquet. Readers pass an explicit schema so a scan never infers types
and so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw samples: one row per decoded record message of a loaded activity file.
RAW_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("rider_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("heart_rate", T.LongType()),
        T.StructField("power", T.LongType()),
        T.StructField("cadence", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("enhanced_speed", T.DoubleType()),
    ]
)

RAW_SAMPLE_COLUMNS = tuple(f.name for f in RAW_SAMPLES_SCHEMA.fields)

# Landing folder listing, the columns a binary file source yields plus the rider folder.
ACTIVITY_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("rider_id", T.LongType()),
    ]
)

RIDERS_SCHEMA = T.StructType(
    [
        T.StructField("rider_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("ftp_watts", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def read_ride_samples(spark: SparkSession, path: str) -> DataFrame:
    """The raw sample table at ``path``: files of the folder itself and of the parts that loads added."""
    return spark.read.schema(RAW_SAMPLES_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def read_activity_files(spark: SparkSession, path: str) -> DataFrame:
    """A stored listing of the landing folder (path, modification_time, length, content, rider_id)."""
    return spark.read.schema(ACTIVITY_FILES_SCHEMA).parquet(path)


def read_riders(spark: SparkSession, path: str) -> DataFrame:
    """Rider profiles."""
    return spark.read.schema(RIDERS_SCHEMA).parquet(path)


def append_samples(samples: DataFrame, path: str, part: str | None = None) -> tuple[int, str]:
    """Append rows to the raw sample table under its explicit eight-column schema.

    The rows become one part of the table (see ``write_part``); without a name they get a
    new one. Returns (rows written, target path). The count is observed while the write
    runs, so the rows are not computed a second time to count them.
    """
    typed = samples.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SAMPLES_SCHEMA.fields])
    observation = Observation("appended")
    counted = typed.observe(observation, F.count(F.lit(1)).alias("rows"))
    written = write_part(counted, path, part or f"run_id={new_run_id()}")
    return int(observation.get["rows"]) if written else 0, path


def new_run_id() -> str:
    """A name for a run; later runs have names that sort later."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S-%f}-{uuid.uuid4().hex[:8]}"


def write_part(df: DataFrame, table: str, part: str) -> bool:
    """Write ``df`` as the folder ``part`` of a table, whole or not at all.

    The rows are written to a folder that readers skip, which is then renamed. A part that
    exists stays as it is, so repeating the write after a stop changes nothing. Returns
    whether the part was written.
    """
    spark = df.sparkSession
    if table_exists(spark, f"{table}/{part}"):
        return False
    hidden = hidden_folder(table)
    df.write.parquet(hidden)
    publish_folder(spark, hidden, f"{table}/{part}")
    return True


def hidden_folder(parent: str) -> str:
    """A new folder name below ``parent`` that Spark's readers skip."""
    return f"{parent}/_writing-{uuid.uuid4().hex}"


def publish_folder(spark: SparkSession, written: str, final: str) -> None:
    """Make a fully written folder visible under its final name, by one rename."""
    fs, source = _fs(spark, written)
    if not fs.rename(source, _fs(spark, final)[1]):
        raise OSError(f"could not move {written} to {final}")


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Put the table that waits at ``replacement_path``, if any, in the place of ``table``.

    The replaced table stays beside it under a name of its own, to be pruned by your own
    retention rule. If this stops between the two renames, the next call does the second one.
    """
    waiting = replacement_path(table)
    if table_exists(spark, waiting):
        if table_exists(spark, table):
            publish_folder(spark, table, f"{table}-replaced-{new_run_id()}")
        publish_folder(spark, waiting, table)


def replacement_path(table: str) -> str:
    """Where a fully written new version of a table waits to take its place."""
    return f"{table}-replacement"


def part_names(spark: SparkSession, table: str) -> list[str]:
    """Names of the folders of a table in ascending order, without hidden ones; none if there is no table."""
    fs, folder = _fs(spark, table)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def loose_files(spark: SparkSession, table: str) -> tuple[str | None, str]:
    """A checksum of the data files in a table's own folder, and a path that reads just them; None if there are none.

    A table may also be a single file. Names, sizes and times count, not content.
    """
    fs, folder = _fs(spark, table)
    if not fs.exists(folder):
        return None, table
    files = [s for s in fs.listStatus(folder) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    if not files:
        return None, table
    listing = sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in files)
    single = fs.getFileStatus(folder).isFile()
    return hashlib.sha256("\n".join(listing).encode()).hexdigest()[:16], table if single else f"{table}/*.parquet"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and read it from there.

    Used for small intermediate results (one row per file or per group) that feed more
    than one branch of a plan, so the expensive scan behind them runs once and a lost
    executor does not recompute it. The session's ``spark.checkpoint.dir`` is used.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)


def deal_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in exactly ``spark.sql.shuffle.partitions`` partitions.

    Without a number Spark merges partitions up to a size in bytes. Samples compress so well
    that one task would then sort or group many millions of them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``.

    Only a missing path counts as absent; any other failure (permissions, a broken
    file system) propagates, so a passing outage cannot masquerade as an empty table.
    """
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file instead of a folder."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for lineage cuts and staging (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("spark.checkpoint.dir is not set; staging needs a shared folder")
    return configured.rstrip("/")


def new_staging_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's staged tables."""
    return f"{scratch_root(spark)}/ridewire-{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run created."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
