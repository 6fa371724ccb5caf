"""Shards have near-equal sizes, gapless places, and keep most slots when rebalanced."""

import zlib
from collections import Counter, defaultdict

from ridewire.llm import virtual_slots

SCHEMA = "doc_id long, text string, shard string, size string"


def test_sizes_places_and_versions(spark, scratch_dir):
    texts = [None, "", "é" * 50, "same", "same"] + ["word " * (i % 97) for i in range(3000)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(3, "same", "y", None), (None, None, None, None)]
    docs, path = spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/slots"
    got = virtual_slots.shard_documents(spark, docs, path, shards=8).collect()
    size = {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, size[i], zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    places, total = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.place)
        total[r.shard] += r.size
    assert set(places) == set(range(8)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(total.values()) - min(total.values()) <= max(size.values())

    before = {r.doc_id: r.shard for r in got}
    grown = {r.doc_id: r.shard for r in virtual_slots.shard_documents(spark, docs, path, shards=9).collect()}
    moved = sum(size[i] for i in before if before[i] != grown[i])
    assert moved < 0.15 * sum(size.values()) and set(grown.values()) == set(range(9))
    first, second = virtual_slots.load_map(spark, path, 0), virtual_slots.load_map(spark, path)
    assert len(first) == len(second) == virtual_slots.SLOTS and max(first.values()) == 7 and max(second.values()) == 8


def test_empty_table_and_one_large_slot(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    assert virtual_slots.shard_documents(spark, docs, f"{scratch_dir}/slots").count() == 0
    shard_of = virtual_slots.balance({0: 1000, 1: 10, 2: 10}, shards=2)
    assert shard_of[1] == shard_of[2] != shard_of[0]
