"""Declared data tests on the derived tables: not-null and per-rider uniqueness.

Each table's not-null checks are one aggregation of ``count_if`` columns; uniqueness
is a grouped count over (rider, value). Nearly every sample is a group of its own, so samples
are dealt out by rider and value first; those without a value spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.sources.tables import deal_rows

# Declared not-null columns of each derived table.
NOT_NULL_RULES = (
    ("augmented_data", ("file_name", "local_timestamp", "date", "time")),
    ("training", ("date", "start_time", "end_time")),
    ("zone", ("date",)),
)

# Declared unique columns, checked within each rider.
UNIQUE_RULES = (
    ("augmented_data", "local_timestamp"),
    ("training", "date"),
    ("zone", "date"),
)


def _tables(augmented: DataFrame, training: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    return {"augmented_data": augmented, "training": training, "zone": zones}


def check_not_null(augmented: DataFrame, training: DataFrame, zones: DataFrame) -> DataFrame:
    """Eight rows (table_name, column_name, failures): rows with a null in a declared column."""
    tables = _tables(augmented, training, zones)
    parts = []
    for table, cols in NOT_NULL_RULES:
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], list(cols), "column_name", "failures").select(
                F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _repeated(df: DataFrame, table: str, column: str, keys: tuple[str, ...]) -> DataFrame:
    value = F.col(column)
    filled = df.where(value.isNotNull())
    if table == "augmented_data":
        filled = deal_rows(filled.select(*keys, column), *keys, column)
    counted = filled.groupBy(*keys, column).count().where(F.col("count") > 1)
    # Dates print as yyyy-MM-dd; local times as yyyy-MM-dd HH:mm:ss (fractions dropped).
    text = value.cast("string") if column == "date" else F.substring(value.cast("string"), 1, 19)
    return counted.select(
        F.lit(table).alias("table_name"), *keys, text.alias("value"), F.col("count").alias("occurrences")
    )


def check_unique(augmented: DataFrame, training: DataFrame, zones: DataFrame,
                 keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """Repeated non-null values of the declared unique columns, per rider, with their counts.

    Values are text: ``yyyy-MM-dd HH:mm:ss`` for local times and ``yyyy-MM-dd`` for dates.
    """
    tables = _tables(augmented, training, zones)
    return reduce(DataFrame.unionByName, [_repeated(tables[t], t, c, keys) for t, c in UNIQUE_RULES])


def _table_checks(df: DataFrame, table: str, not_null: tuple[str, ...], unique: str,
                  keys: tuple[str, ...]) -> DataFrame:
    """All checks of one table in one grouped pass keyed by (rider, unique column).

    Each group carries its row count and its null counts; a second, tiny aggregation
    adds them up. A mart grouped by (rider, date) is already partitioned that way, so
    its pass needs no further shuffle.
    """
    others = [c for c in not_null if c != unique]
    groups = df.groupBy(*keys, unique).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in others]
    )
    u = F.col(unique)
    totals = groups.agg(
        *[F.sum(c).alias(c) for c in others],
        F.sum(F.when(u.isNull(), F.col("_rows")).otherwise(0)).alias(unique),
        F.count_if(u.isNotNull() & (F.col("_rows") > 1)).alias("_unique"),
    )
    long = totals.unpivot([], [*not_null, "_unique"], "_check", "failures")
    is_unique = F.col("_check") == "_unique"
    return long.select(
        F.lit(table).alias("table_name"),
        F.when(is_unique, F.lit(unique)).otherwise(F.col("_check")).alias("column_name"),
        F.when(is_unique, F.lit("unique")).otherwise(F.lit("not_null")).alias("test"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def run_data_tests(augmented: DataFrame, training: DataFrame, zones: DataFrame,
                   keys: tuple[str, ...] = ("rider_id",)) -> DataFrame:
    """All eleven checks: (table_name, column_name, test, failures), 0 when a check passes.

    A unique check fails once per distinct (rider, value) pair that repeats. Each table
    is read once.
    """
    tables = _tables(augmented, training, zones)
    unique_of = dict(UNIQUE_RULES)
    keys_of = dict.fromkeys(tables, keys) | {"augmented_data": (*keys, "_spread")}
    time = unique_of["augmented_data"]
    # Rows without a time are only counted, so they need not meet in one group.
    spread = augmented.withColumn("_spread", F.when(F.col(time).isNull(), F.monotonically_increasing_id() % 1000))
    used = dict.fromkeys([*keys_of["augmented_data"], time, *dict(NOT_NULL_RULES)["augmented_data"]])
    tables["augmented_data"] = deal_rows(spread.select(*used), *keys, time, "_spread")
    parts = [
        _table_checks(tables[table], table, cols, unique_of[table], keys_of[table]) for table, cols in NOT_NULL_RULES
    ]
    return reduce(DataFrame.unionByName, parts)


def failing_checks(report: DataFrame) -> DataFrame:
    """Only the checks with failures."""
    return report.where(F.col("failures") > 0)
