"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. To find all fingerprints
within ``max_bits`` bits of each other without comparing all of them, the 64 bits are cut
into segments. If two fingerprints differ in few bits, they differ in even fewer bits in at
least one segment. Each fingerprint is filed under the plain value of each segment; each
fingerprint also looks up every value within a small Hamming ball around its own segment.
Matches are then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.arrow_text import map_texts
from ridewire.llm.components import connected_components, joining_links
from ridewire.sources.tables import cut_lineage

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority of the shingle hashes in each bit, as a signed long; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count each time,
    and a text shorter than a shingle is one shingle. A tie gives a zero bit.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    width = min(shingle_words, len(words))
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts[:-width].tolist(), starts[width:].tolist())],
        np.uint64,
    )
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):  # 64 bytes a hash: keep very long texts in bounds
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; a null text counts as empty."""

    def run(texts: list[bytes | None]) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())}

    return map_texts(docs, run, "fingerprint long", id_col, text_col)


def segment_plan(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """For each segment its shift, its mask, and the patterns of the Hamming ball to look up.

    Radii r_i with sum(r_i + 1) > max_bits suffice: if every segment differed in more than
    r_i bits, the whole would differ in more than max_bits.
    """
    if not 1 <= segments <= BITS or max_bits < 0:
        raise ValueError("segments must lie between 1 and 64, and max_bits must not be negative")
    plan, shift = [], 0
    for i in range(segments):
        width = BITS // segments + (i < BITS % segments)
        radius = (max_bits - i) // segments
        ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        if ball:
            plan.append((shift, (1 << width) - 1, ball))
        shift += width
    return plan


def near_links(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """(a, b) for all pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``. A pair may come more than once.
    """

    def places(segment: int, shift: int, mask: int, ball: list[int]) -> Column:
        """The segment's value with each pattern of the ball applied."""
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit(mask))
        patterns = F.array(*[F.lit(p).cast("long") for p in ball])
        return F.transform(patterns, lambda p: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(p).alias("key")))

    plan = segment_plan(max_bits, segments)
    filed = F.flatten(F.array(*[places(i, shift, mask, [0]) for i, (shift, mask, _) in enumerate(plan)]))
    looked_up = F.flatten(F.array(*[places(i, *segment) for i, segment in enumerate(plan)]))
    table = prints.select(F.col("fingerprint").alias("a"), F.explode(filed).alias("at")).select("a", "at.*")
    probes = prints.select(F.col("fingerprint").alias("b"), F.explode(looked_up).alias("at")).select("b", "at.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same_key = (table["segment"] == probes["segment"]) & (table["key"] == probes["key"])
    # Spark takes the size before explode() for the size of a side, and would broadcast far more than fits the driver.
    return table.hint("merge").join(probes, same_key & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    segments: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, itself included. Copies share one fingerprint and are linked once, not pair by
    pair. Null and empty texts have fingerprint zero and are linked like any other; a row
    without an id belongs to its fingerprint's group, whose component_id is null only if no
    member has an id. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = joining_links(near_links(first.select("fingerprint"), max_bits, segments))
    # Named by its smallest id, a fingerprint tells its whole component that id; those without an id come last.
    name = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "fingerprint")
    named = first.select(F.col("fingerprint").alias("of"), name.alias("name"))
    for end in ("a", "b"):
        links = links.join(named, F.col(end) == F.col("of")).withColumn(end, F.col("name")).select("a", "b")
    groups = connected_components(links).select("node.fingerprint", F.col("component.first_id").alias("component_id"))
    members = first.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
