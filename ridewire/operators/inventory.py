"""Inventories of loaded and landed files: per-file profiles and copies.

Copies are found without comparing files pairwise. Loaded files get an order-free
fingerprint of their sample multiset (row count plus two independent sums of 64-bit
row hashes, added exactly as decimals); landed files are grouped by a SHA-256 of
their bytes. Group sizes and representatives come from a grouped aggregation, which
combines map-side, and are joined back to the files: a group of copies holding a
large share of all files never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.sources.tables import cut_lineage

SAMPLE_VALUE_COLUMNS = ("timestamp", "heart_rate", "power", "cadence", "speed", "enhanced_speed")


def loaded_file_inventory(samples: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Per (rider, file_name): samples, distinct and null timestamps, first and last timestamp.

    Duplicate appends show as ``samples > distinct_timestamps``; unset device clocks as a
    ``first_timestamp`` near 1989-12-31.
    """
    ts = F.col("timestamp")
    return (
        samples.where(F.col("file_name").isNotNull())
        .groupBy(*keys, "file_name")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct(ts).alias("distinct_timestamps"),
            F.count_if(ts.isNull()).alias("null_timestamps"),
            F.min(ts).alias("first_timestamp"),
            F.max(ts).alias("last_timestamp"),
        )
    )


def _row_hash(seed: int) -> F.Column:
    """A 64-bit hash of one sample row in which nulls are distinguished from values."""
    cols = []
    for c in SAMPLE_VALUE_COLUMNS:
        col = F.col(c)
        if c in ("speed", "enhanced_speed"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # -0.0 and 0.0 are the same speed
        cols.append(col)
    null_mask = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(SAMPLE_VALUE_COLUMNS)), F.lit(0))
    return F.xxhash64(F.lit(seed), null_mask, *cols)


def file_fingerprints(samples: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Order-free fingerprint of each loaded file's sample multiset.

    Sums of row hashes are commutative, so the fingerprint ignores row order and counts
    repeats; decimal sums are exact and cannot overflow.
    """
    return (
        samples.where(F.col("file_name").isNotNull())
        .groupBy(*keys, "file_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(_row_hash(1).cast("decimal(20,0)")).alias("_h1"),
            F.sum(_row_hash(2).cast("decimal(20,0)")).alias("_h2"),
        )
    )


def renamed_copy_loads(samples: DataFrame, keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Loaded files whose samples equal another loaded file's of the same rider.

    One row per file in a group of two or more: copies (files in the group) and
    group_file (the smallest name in the group, by byte order).

    Files first group by fingerprint; each member is then confirmed against the group's
    smallest file by joining their distinct rows with multiplicities (nulls equal to
    nulls), so a fingerprint collision cannot report a false copy. The confirmation reads
    only the samples of files that share a fingerprint with another file.
    """
    prints = cut_lineage(file_fingerprints(samples, keys))
    fp = [*keys, "_n", "_h1", "_h2"]
    groups = prints.groupBy(*fp).agg(
        F.count(F.lit(1)).alias("_members"), F.min("file_name").alias("group_file")
    ).where(F.col("_members") >= 2)
    # One row per file that shares a fingerprint with another file.
    members = cut_lineage(prints.join(groups, fp).select(*keys, "file_name", "group_file"))

    # Distinct rows with multiplicities, for the candidate files only; read once.
    candidate_rows = samples.join(members.select(*keys, "file_name"), [*keys, "file_name"], "left_semi")
    counted = cut_lineage(
        candidate_rows.groupBy(*keys, "file_name", *SAMPLE_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    )
    mine = counted.join(members, [*keys, "file_name"]).where(F.col("file_name") != F.col("group_file"))
    rep = counted.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("file_name").alias("_r_file"),
        *[F.col(c).alias(f"_r_{c}") for c in SAMPLE_VALUE_COLUMNS],
        F.col("_m").alias("_r_m"),
    )
    cond = [mine[k] == rep[f"_r_{k}"] for k in keys] + [mine["group_file"] == rep["_r_file"]]
    cond += [mine[c].eqNullSafe(rep[f"_r_{c}"]) for c in SAMPLE_VALUE_COLUMNS]
    matched = mine.join(rep, cond, "left").select(
        *keys, "file_name", "group_file", (F.col("_m") == F.col("_r_m")).alias("_same")
    )
    confirmed = cut_lineage(
        matched.groupBy(*keys, "file_name", "group_file")
        .agg(F.bool_and(F.coalesce("_same", F.lit(False))).alias("_ok"))
        .where("_ok")
        .select(*keys, "file_name", "group_file")
    )
    representatives = confirmed.select(*keys, F.col("group_file").alias("file_name"), "group_file").distinct()
    group = confirmed.unionByName(representatives)
    sizes = confirmed.groupBy(*keys, "group_file").agg((F.count(F.lit(1)) + 1).alias("copies"))
    return group.join(sizes, [*keys, "group_file"]).select(*keys, "file_name", "copies", "group_file")


def duplicate_content_files(completed: DataFrame) -> DataFrame:
    """Landed files whose bytes equal another landed file's, across riders.

    Zero-byte files are left out. Files group by length and SHA-256 of the content, so
    only 40 bytes per file cross the shuffle.
    """
    hashed = cut_lineage(
        completed.where(F.col("length") > 0).select(
            "rider_id", "file_name", "path", "length", F.sha2("content", 256).alias("_sha")
        )
    )
    groups = hashed.groupBy("length", "_sha").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("group_path")
    ).where(F.col("copies") >= 2)
    return hashed.join(groups, ["length", "_sha"]).select("rider_id", "file_name", "path", "copies", "group_path")
