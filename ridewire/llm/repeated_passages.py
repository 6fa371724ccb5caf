"""Remove passages that occur more than once, found with suffix arrays.

To find every repeated string of ``length`` bytes without one suffix array over all texts,
the work is dealt to shards by content. Each window of ``length`` bytes is known by the
smallest hash among its short substrings, its anchor: equal windows have equal anchors, and
neighbouring windows mostly share theirs. A run of such neighbours that occurs again as a
whole is repeated, all of it. What is left to search is one copy of each distinct run whose
anchor has others. A shard sorts the suffixes of its
runs by Larsson-Sadakane refinement and gets their common prefixes by Kasai's rule. An
anchor with very many runs is split over several shards, whose sorted windows are then
merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.sources.tables import cut_lineage

FACTOR = 0x9E3779B97F4A7C15
# Windows looked at together and bytes in a suffix array: they bound the memory of a task.
SECTION, SHARD_BYTES = 1_000_000, 2_000_000
# The lowest bits of an anchor's hash give way to its place in the section.
PLACE = np.uint64(2**21 - 1)


class Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, for hashes of any substring."""

    def __init__(self, count: int):
        self.up, self.down = (np.full(count, f % 2**64, np.uint64) for f in (FACTOR, pow(FACTOR, -1, 2**64)))
        self.up[0] = self.down[0] = 1
        np.multiply.accumulate(self.up, out=self.up)
        np.multiply.accumulate(self.down, out=self.down)


def prefix_sums(data: np.ndarray, powers: Powers) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers.up[: len(data)], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that the smallest is as good as random."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def runs_of(data: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor in the same place: first window, number of windows, anchor, hash of the run's bytes."""
    short = min(32, -(-length // 4))
    sums, width = prefix_sums(data, powers), length - short + 1
    hashes = mixed((sums[short:] - sums[:-short]) * powers.down[: len(data) - short + 1])
    low = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first counts
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[: size - width], low[width - size :])
    change = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    first, count = change, np.diff(np.append(change, len(low)))
    body = mixed((sums[first + count + length - 1] - sums[first]) * powers.down[first]) + count.astype(np.uint64)
    return first, count, (low[first] >> np.uint64(21)).view(np.int64), body.view(np.int64)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """All suffixes in order, by Larsson-Sadakane refinement.

    Suffixes are sorted by eight bytes first. Then only groups of equal ones are sorted on, by
    the rank of what follows, which doubles the bytes compared in each round.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + len(data)]
    order = np.argsort(key)
    rank = np.full(len(data) + 1, -1, np.int64)
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    rank[order] = head
    places, sorted_bytes = np.arange(len(data)), 8
    while True:
        last = np.append(head[1:] != head[:-1], True)
        single = last & np.concatenate([[True], last[:-1]])
        places, head = places[~single], head[~single]
        if not len(places):
            return order
        suffixes = order[places]
        key = head << 32 | rank[np.minimum(suffixes + sorted_bytes, len(data))] + 1
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[places] = suffixes
        new = np.concatenate([[True], key[1:] != key[:-1]])
        head = np.maximum.accumulate(np.where(new, places, 0))
        rank[suffixes] = head
        sorted_bytes *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int, lanes: int = 8192) -> np.ndarray:
    """For each suffix how many bytes, up to ``length``, it shares with the one before it in order.

    By Kasai's rule the next suffix of the text shares at most one byte less, so only few
    bytes are compared. The text is cut into lanes that advance side by side.
    """
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    words = np.zeros(len(data) + length, np.uint64)
    for i in range(8):
        words |= padded[i : i + len(words)].astype(np.uint64) << np.uint64(8 * i)
    shared = np.zeros(len(data), np.int64)
    step = -(-len(data) // lanes)
    known = np.zeros(-(-len(data) // step), np.int64)
    for i in range(step):
        at = np.arange(i, len(data), step)
        known = np.maximum(known[: len(at)] - 1, 0)
        known[before[at] < 0] = 0
        going = np.flatnonzero((before[at] >= 0) & (known < length))
        while len(going):
            differ = words[at[going] + known[going]] ^ words[before[at[going]] + known[going]]
            lowest = np.bitwise_count((differ & -differ) - np.uint64(1)) // 8
            known[going] += np.where(differ == 0, 8, lowest.astype(np.int64))
            going = going[(differ == 0) & (known[going] < length)]
        shared[at] = known
    ends = len(data) - np.maximum(np.arange(len(data)), before)
    return np.minimum(np.minimum(shared, length), ends)


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``data`` whether the ``length`` bytes from there on start anywhere else in it."""
    if not len(data):
        return np.zeros(0, bool)
    order = suffix_order(data)
    equal = common_prefixes(data, order, length)[order] >= length
    found = np.zeros(len(data), bool)
    found[order] = equal | np.append(equal[1:], False)
    return found


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    """(doc_key, text_key, first, count, anchor, body) for all runs of all texts."""
    names = ["doc_key", "text_key", "first", "count", "anchor", "body"]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(SECTION + length)
        for batch in rows:
            found = []
            for doc_key, text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for start in range(0, len(text) - length + 1, SECTION):
                    first, *rest = runs_of(np.frombuffer(text, np.uint8)[start : start + SECTION + length - 1], length, powers)
                    found.append((np.full(len(first), doc_key), np.full(len(first), text_key), first + start, *rest))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    long = texts.where(F.octet_length("bytes") >= length)
    return long.select("doc_key", "text_key", "bytes").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _search_shards(records: DataFrame, length: int) -> DataFrame:
    """(anchor, body, start, stop, windows): the repeated windows of each run, by one suffix array a shard.

    ``windows`` has hashes of all windows of runs whose anchor is split over several shards.
    """

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(2 * length)

        def shard(held: list[tuple]) -> pa.RecordBatch:
            texts = [np.frombuffer(r[4], np.uint8) for r in held]
            # No UTF-8 text has this byte, so no window across two runs equals one of a text.
            joined = np.frombuffer(b"\xff".join(r[4] for r in held), np.uint8)
            hit, at, out = repeated_windows(joined, length), 0, []
            for (anchor, _, parts, body, _), text in zip(held, texts):
                own = np.concatenate([[False], hit[at : at + len(text) - length + 1], [False]])
                edges = np.flatnonzero(own[1:] != own[:-1])
                at += len(text) + 1
                windows = None
                if parts > 1:
                    sums = prefix_sums(text, powers)
                    windows = mixed((sums[length:] - sums[:-length]) * powers.down[: len(text) - length + 1]).view(np.int64)
                out.append((anchor, body, edges[::2], edges[1::2], windows))
            kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["anchor", "body", "start", "stop", "windows"])

        held, size = [], 0
        for batch in rows:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[:2] != held[-1][:2]:
                    yield shard(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield shard(held)

    dealt = records.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    lists = "start array<long>, stop array<long>, windows array<long>"
    return dealt.select("anchor", "part", "parts", "body", "bytes").mapInArrow(search, f"anchor long, body long, {lists}")


def _merge_shards(found: DataFrame) -> DataFrame:
    """(anchor, body, start, stop) of windows that runs in different shards of one anchor share.

    The windows of all such shards are dealt and sorted by their hash, and each is looked up
    among the others by binary search.
    """
    windows = found.where("windows is not null").select("anchor", "body", F.posexplode("windows").alias("start", "window"))

    def merge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, alone = None, None  # the last hash so far, and its row if there was but one
        for batch in rows:
            window = batch.column(3).to_numpy()
            if not len(window):
                continue
            repeated = np.searchsorted(window, window, "right") - np.searchsorted(window, window, "left") > 1
            if window[0] == last:
                repeated |= window == last
                if alone is not None:
                    yield alone
            if window[-1] != last:
                alone = None if repeated[-1] else batch.slice(len(window) - 1).select([0, 1, 2])
            elif window[0] == last:
                alone = None
            last = window[-1]
            yield batch.filter(pa.array(repeated)).select([0, 1, 2])

    dealt = windows.select("anchor", "body", F.col("start").cast("long"), "window").repartition("window").sortWithinPartitions("window")
    merged = dealt.mapInArrow(merge, "anchor long, body long, start long")
    return merged.withColumn("stop", F.col("start") + 1)


def _distinct_runs(runs: DataFrame) -> DataFrame:
    """(anchor, body, times, at, others): each distinct run that is repeated as a whole or shares its anchor with ``others``.

    ``at`` is one of its places.
    """
    place = F.min(F.struct("doc_key", "text_key", "first", "count")).alias("at")
    distinct = runs.groupBy("anchor", "body").agg(place, F.count(F.lit(1)).alias("times"))
    anchors = distinct.groupBy("anchor").agg(F.sum("times").alias("all"), (F.count(F.lit(1)) - 1).alias("others")).where("all > 1")
    return distinct.join(anchors, "anchor").select("anchor", "body", "times", "at", "others")


def _runs_to_search(distinct: DataFrame, shard_runs: int) -> DataFrame:
    """For each text the runs to take from it: one copy of each distinct run that shares its anchor with others."""
    parts = F.ceil((F.col("others") + 1) / shard_runs)
    each = distinct.where("others > 0").withColumn("parts", parts)
    run = F.struct("at.first", "at.count", "anchor", F.pmod("body", "parts").alias("part"), "parts", "body")
    return each.groupBy("at.doc_key", "at.text_key").agg(F.collect_list(run).alias("runs"))


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, shard_runs: int = 2000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes found anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the bytes
    left, joined). Every occurrence goes, also within one document, and overlapping ones;
    matches never cross documents. Texts are UTF-8 bytes, and a null text is empty. Repeated
    rows are copies of each other, whether they have an id or not. An anchor with more than
    ``shard_runs`` distinct runs is split over several shards. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc_key"),
        F.xxhash64(text).alias("text_key"),
        text.cast("binary").alias("bytes"),
    )
    keys = ["doc_key", "text_key"]
    runs = cut_lineage(_find_runs(texts, length))
    distinct = cut_lineage(_distinct_runs(runs))
    wanted = _runs_to_search(distinct, shard_runs)

    def cut(run: Column) -> Column:
        taken = F.substring("bytes", run["first"].cast("int") + 1, (run["count"] + length - 1).cast("int"))
        return F.struct(run["anchor"], run["part"], run["parts"], run["body"], taken.alias("bytes"))

    records = texts.join(wanted, keys).select(F.explode(F.transform("runs", cut)).alias("r")).select("r.*")
    found = cut_lineage(_search_shards(records, length))
    inside = found.dropDuplicates(["anchor", "body"]).select("anchor", "body", F.explode(F.arrays_zip("start", "stop")).alias("hit"))
    # All windows of a run that occurs again as a whole are repeated.
    copied = distinct.where("times > 1").select("anchor", "body", F.lit(0).cast("long").alias("start"), F.col("at.count").alias("stop"))
    hits = inside.select("anchor", "body", "hit.start", "hit.stop").union(_merge_shards(found).distinct()).union(copied)
    span = F.struct((F.col("first") + F.col("start")).alias("begin"), (F.col("first") + F.col("stop") + length - 1).alias("end"))
    spans = runs.join(hits, ["anchor", "body"]).groupBy(*keys).agg(F.array_sort(F.collect_set(span)).alias("spans"))

    def remove(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for whole, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, removed, count = [], 0, 0, 0
                for span in spans or []:
                    if span["begin"] > at or not count:
                        kept.append(whole[at : span["begin"]])
                        at, count = span["begin"], count + 1
                    removed += max(0, span["end"] - at)
                    at = max(at, span["end"])
                out.append((len(whole), removed, count, b"".join([*kept, whole[at:]])))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans, keys, "left").select(F.col("doc_id").cast("long"), "bytes", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
