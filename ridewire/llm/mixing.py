"""Mix sources, languages and topics to target weights by iterative proportional fitting.

Each cell (source, language, topic) has one sampling rate. The rates are raked: scaled so
that the expected tokens of every source meet their target, then of every language, then of
every topic, again and again until all hold together. Documents are then sampled by the
rate of their cell. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.small_tables import broadcast_if_small
from ridewire.sources.tables import cut_lineage

MARGINS = ("source", "language", "topic")


def topic_of(text: Column) -> Column:
    """What a text mainly deals in, by signs on its surface: legal notes, tables, markup, contacts, or prose."""
    length = F.greatest(F.length(text), F.lit(1))
    return (
        F.when(text.rlike("(?i)licen[sc]e|copyright|all rights reserved"), "legal")
        .when(F.regexp_count(text, F.lit(r" \| ")) * 50 > length, "table")
        .when(F.regexp_count(text, F.lit("[#$%&*<>{}]")) * 50 > length, "markup")
        .when(text.contains("@"), "contact")
        .otherwise("prose")
    )


def smoothed_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """(margin, target share): each value's share of tokens raised to ``power``, so that small ones gain."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("target"))
    return sums.withColumn("target", F.col("target") / F.sum("target").over(Window.partitionBy(F.lit(0))))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], budget: float, tolerance: float = 0.001, max_sweeps: int = 25
) -> DataFrame:
    """``cells`` with the ``rate`` at which their documents are to be sampled.

    ``cells`` has a row for each combination of margins, with its ``tokens``; each table of
    ``targets`` gives a share to every value of one margin. ``budget`` is the share of all
    tokens to keep. No rate exceeds 1: where a target asks for more than there is, everything
    is taken, and the others make up for it.
    """
    everything = Window.partitionBy(F.lit(0))
    for margin, shares in targets.items():
        cells = cells.join(shares.select(margin, F.col("target").alias(f"{margin}_target")), margin, "left")
    wanted = cells.withColumn("kept", F.sum("tokens").over(everything) * budget).withColumn("rate", F.lit(float(budget)))
    cells = cut_lineage(wanted.fillna(0.0, [f"{m}_target" for m in targets]))
    for _ in range(max_sweeps):
        before = F.col("rate")
        swept = cells.withColumn("before", before)
        for margin in targets:
            expected = F.sum(F.col("rate") * F.col("tokens")).over(Window.partitionBy(margin))
            scale = F.when(expected > 0, F.col("kept") * F.col(f"{margin}_target") / expected).otherwise(0.0)
            swept = swept.withColumn("scale", scale).withColumn("rate", F.least(F.lit(1.0), F.col("rate") * F.col("scale")))
        cells = cut_lineage(swept.drop("scale"))
        change = cells.agg(F.max(F.abs(F.col("rate") - F.col("before")))).first()[0]
        cells = cells.drop("before")
        if change is None or change < tolerance:
            break
    return cells.select(*targets, "tokens", "rate")


def mix(
    docs: DataFrame,
    budget: float = 0.8,
    power: float = 0.8,
    targets: dict[str, DataFrame] | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Sampling rate and decision of every row of ``docs``.

    Returns doc_id, source, language, topic, tokens (a quarter of the text's bytes, rounded
    up), rate, sampled, and the struct ``row`` of the columns that came. ``targets`` gives (value, target) shares for margins whose
    natural shares, smoothed by ``power``, won't do. The decision depends on the id, the text
    and the seed only, so equal rows share it and a lost task decides alike. Null margins form
    a value of their own, and a null text has no tokens but belongs to a cell like any other.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) / F.lit(float(2**53))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("language"),
        topic_of(text).alias("topic"),
        F.ceil(F.octet_length(text) / 4).alias("tokens"),
        draw.alias("draw"),
        F.struct("*").alias("row"),
    )
    cells = cut_lineage(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    shares = {m: (targets or {}).get(m) or smoothed_targets(cells, m, power) for m in MARGINS}
    rates = broadcast_if_small(rake(cells, shares, budget).drop("tokens"))
    sampled = (F.col("draw") < F.col("rate")).alias("sampled")
    return rows.join(rates, list(MARGINS)).select("doc_id", *MARGINS, "tokens", "rate", sampled, "row")
