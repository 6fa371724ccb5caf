"""How a rider's form develops: best power over fixed durations, and training load that fades with time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import N_ZONES
from ridewire.operators.marts import zone_columns
from ridewire.sources.tables import deal_rows

# Durations of the power curve in seconds: sprint, minute, five minutes, twenty minutes, hour.
CURVE_SECONDS = (5, 60, 300, 1200, 3600)
CHUNK_SECONDS = 86_400

# Time constants in days of long-term fitness and short-term fatigue.
FITNESS_DAYS, FATIGUE_DAYS = 42, 7
# Days whose loads are summed as one block. Weights within a block stay far from overflow.
BLOCK_DAYS = 256


def power_duration_curve(samples: DataFrame, seconds: Sequence[int] = CURVE_SECONDS) -> DataFrame:
    """Each rider's best mean power over windows of ``seconds`` and the first second of the earliest best window.

    A window is that many consecutive seconds, the first and last of which have power. A
    second's power is the highest of its samples, or 0 without any, so repeated samples and
    copies of files change nothing. Samples without time or power are left out, and a rider
    without a long enough window has no row for that duration.

    The power within a window is the difference of two running sums. Each day of a rider is
    a group of its own, with the seconds after midnight that a window can reach into, so a
    rider with very many samples spreads over many tasks.
    """
    reach = max(seconds)
    if reach > CHUNK_SECONDS:
        raise ValueError("a window can't be longer than a day")
    known = samples.where(F.col("timestamp").isNotNull() & F.col("power").isNotNull())
    second = F.unix_seconds("timestamp").alias("second")
    dated = known.select("rider_id", second, "power").withColumn("day", F.floor(F.col("second") / CHUNK_SECONDS))
    early = F.pmod("second", F.lit(CHUNK_SECONDS)) < reach - 1
    days = F.explode(F.when(early, F.array("day", F.col("day") - 1)).otherwise(F.array("day"))).alias("day")
    # Grouping by second after the shuffle by day moves no row a second time.
    dealt = deal_rows(dated.select("rider_id", days, "second", "power"), "rider_id", "day")
    by_second = dealt.groupBy("rider_id", "day", "second").agg(F.max("power").alias("power"))
    day = Window.partitionBy("rider_id", "day").orderBy("second")
    so_far = by_second.withColumn("total", F.sum("power").over(day.rowsBetween(Window.unboundedPreceding, 0)))

    def window_sum(length: int) -> Column:
        """Power from this second to the last one of the window; null if that has none."""
        last = F.first("total").over(day.rangeBetween(length - 1, length - 1))
        return (last - F.col("total") + F.col("power")).alias(f"_{length}")

    sums = so_far.select("rider_id", "day", "second", *[window_sum(n) for n in seconds])
    own = sums.where(F.floor(F.col("second") / CHUNK_SECONDS) == F.col("day"))
    best = own.groupBy("rider_id").agg(
        *[F.max(F.when(F.col(f"_{n}").isNotNull(), F.struct(F.col(f"_{n}").alias("sum"), (-F.col("second")).alias("start")))).alias(f"_{n}") for n in seconds]
    )
    each = F.array(*[F.struct(F.lit(n).alias("seconds"), F.col(f"_{n}").alias("best")) for n in seconds])
    curve = best.select("rider_id", F.explode(each).alias("point")).where("point.best is not null")
    return curve.select(
        "rider_id",
        "point.seconds",
        (F.col("point.best.sum") / F.col("point.seconds")).alias("best_power"),
        F.timestamp_seconds(-F.col("point.best.start")).alias("start_timestamp"),
    )


def fitness_trend(zones: DataFrame) -> DataFrame:
    """Training load of every row of the zone mart, with the fitness and fatigue built up by then.

    The load is minutes in heart-rate zones, weighted 1 to 5. Fitness and fatigue add up a
    rider's loads so far, each divided by the time constant and faded by one part in as many
    for every calendar day since. Days without a row add nothing but fade both.

    A fading sum is a plain running sum if each load is scaled by how far its day lies from a
    common one. Over decades that scale overflows, so it is used within blocks of days, and
    the few totals of earlier blocks are faded one by one.
    """
    counts, _ = zone_columns(N_ZONES)
    load = sum((k * F.col(c) for k, c in enumerate(counts[1:], 2)), F.col(counts[0])) / 60
    day = F.unix_date("date")
    dated = zones.select("rider_id", "date", load.alias("load"), day.alias("day"), F.floor(day / BLOCK_DAYS).alias("block"))
    rider, block = Window.partitionBy("rider_id"), Window.partitionBy("rider_id", "block")
    so_far = block.orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    is_last = F.row_number().over(block.orderBy(F.col("day").desc())) == 1
    marked = dated.select("*", F.when(is_last, F.col("block")).alias("closed"))

    def fading(name: str, constant: int) -> tuple[Column, Column]:
        """The part of this block up to the day, and the block's total at the start of the next."""
        kept = (constant - 1) / constant
        in_block = F.col("day") - F.col("block") * BLOCK_DAYS
        scaled = F.col("load") / constant * F.pow(F.lit(kept), -in_block)
        own = F.sum(scaled).over(so_far) * F.pow(F.lit(kept), in_block)
        return own.alias(name), (F.sum(scaled).over(block) * F.pow(F.lit(kept), F.lit(BLOCK_DAYS))).alias(f"{name}_total")

    constants = {"fitness": FITNESS_DAYS, "fatigue": FATIGUE_DAYS}
    own = marked.select("*", *[part for name, constant in constants.items() for part in fading(name, constant)])
    total = F.when(F.col("closed").isNotNull(), F.struct("closed", *[f"{name}_total" for name in constants]))
    earlier = F.collect_list(total).over(rider.orderBy("block").rangeBetween(Window.unboundedPreceding, -1))

    def carried(name: str, constant: int) -> Column:
        kept = F.lit((constant - 1) / constant)

        def add(sum_: Column, total: Column) -> Column:
            return sum_ + total[f"{name}_total"] * F.pow(kept, F.col("day") - (total["closed"] + 1) * BLOCK_DAYS)

        return F.aggregate("earlier", F.lit(0.0), add)

    return own.withColumn("earlier", earlier).select(
        "rider_id", "date", "load", *[(F.col(name) + carried(name, constant)).alias(name) for name, constant in constants.items()]
    )
