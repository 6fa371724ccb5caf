"""Near-duplicate groups against all-pairs comparison of fingerprints."""

import random

import xxhash
from pyspark.sql import functions as F

from ridewire.llm import simhash
from ridewire.llm.components import connected_components, joining_links

SCHEMA = "doc_id long, text string, component_id string, fingerprint int"


def _print(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable over pairs of at most four differing bits, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def _texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", "  \n\t", "One", "one", "two words", "ONE two\x0bthree four", "one two", "no id"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 400]))
        texts.append(" ".join(words))
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    return texts + [" ".join(rng.choices(vocabulary, k=60_000))]


def test_groups_equal_all_pairs_comparison(spark):
    texts = _texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    prints = {i: _print(t) for i, t, *_ in rows}
    expected = _groups(prints)
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(got) == len(rows) and len(set(expected.values())) < len(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(7, "a b c d e", None, None), (7, "a b c d e", None, None), (None, "a b c d e", None, None), (None, "other text", None, None)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.component_id or 0) for r in got) == [(False, 7), (False, 7), (True, 0), (True, 7)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_link_is_found_for_any_number_of_segments(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for _ in range(6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = {v - (v >> 63 << 64) for v in values}
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for segments in (3, 4, 6):
        assert {tuple(r) for r in simhash.near_links(prints, 4, segments).collect()} == expected


def test_long_chains_become_one_component(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    others = spark.createDataFrame([(100, 101), (101, 100), (200, 200), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain.union(others)).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_thousands_of_near_copies_bring_few_links(spark):
    rng = random.Random(8)
    centre = rng.getrandbits(63)
    near = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), 2)) for _ in range(3000)})
    prints = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    links = simhash.near_links(prints)
    kept = joining_links(links.coalesce(2)).cache()
    assert kept.count() <= 2 * len(near) < links.count() / 100
    assert {r.component for r in connected_components(kept).collect()} == {near[0]}


def test_forgotten_nodes_change_no_group(spark, monkeypatch):
    monkeypatch.setattr("ridewire.llm.components.MAX_REMEMBERED", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        ring = spark.range(40).select(F.col("id").alias("a"), ((F.col("id") * 7 + 1) % 40).alias("b")).coalesce(1)
        expected = sorted(connected_components(ring).collect())
        assert sorted(connected_components(joining_links(ring)).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_looked_up_places_are_never_broadcast(spark):
    links = simhash.near_links(spark.createDataFrame([(v,) for v in range(100)], "fingerprint long").distinct())
    assert links.collect()  # the plan changes as sizes become known
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
