"""Ranked search against scores computed for every document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

from ridewire.llm import lexical_search
from ridewire.llm.lexical_search import search, write_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    """Every document scored for every item, straight from the formula."""
    counts = {doc_id: Counter(terms(text)) for doc_id, text, *_ in docs if terms(text)}
    held = Counter(term for own in counts.values() for term in own)
    total, result, wanted = sum(own.total() for own in counts.values()), [], {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, own_terms in wanted.items():
        scores = []
        for doc_id, own in counts.items():
            relative = 100 - 50 + (50 * own.total() * len(counts)) // total
            score = sum(
                floor(1000 * log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * relative))
                for t in own_terms if t in own
            )
            scores += [(-score, doc_id)] if score > 0 else []
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return result


def test_results_equal_a_full_ranking(spark, scratch_dir, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["The", "the", "Straße", "ÉTÉ", "x-y", "日本語", "a_b"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=n))

    docs = [(i, text(rng.choice([1, 5, 40, 200])), "x") for i in range(700)]
    docs += [(700 + i, "the same text with w5 and w9", "x") for i in range(40)]  # ties
    docs += [(800, None, "x"), (801, "", "x"), (802, "-- !?", "x"), (803, "w7" * 700_000 + " w8 w9 " * 300_000, "x"), (-5, "w250 w251", "x")]
    items = [(i, text(30)) for i in range(12)] + [(20, "same text"), (21, None), (22, "absent"), (23, "w250"), (23, "w251"), (None, "w9 w9 w8")]
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 100)  # several blocks a task
    table = spark.createDataFrame(docs, "doc_id long, text string, terms string").repartition(3)
    write_index(table, f"{scratch_dir}/index")
    found = search(spark, f"{scratch_dir}/index", spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranking(docs, items, 20), key=str)


def test_empty_tables_give_nothing(spark, scratch_dir):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    write_index(nothing, f"{scratch_dir}/none")
    assert search(spark, f"{scratch_dir}/none", items).count() == 0
    write_index(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), f"{scratch_dir}/one")
    assert search(spark, f"{scratch_dir}/one", items.limit(0)).count() == 0
    assert search(spark, f"{scratch_dir}/one", items).count() == 1
