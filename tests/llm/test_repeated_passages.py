"""Removed passages equal those that comparing all substrings finds."""

import random
from collections import Counter

import numpy as np
import pytest

from ridewire.llm import repeated_passages

SCHEMA = "doc_id long, text string, spans string, first int"
LENGTH = 24


def _expected(texts):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - LENGTH + 1):
            if times[text[i : i + LENGTH]] > 1:
                gone[i + 1 : i + 1 + LENGTH] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        yield len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept


def _texts():
    rng = random.Random(10)
    some = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [some(n) for n in (22, 24, 30, 90, 700)]
    texts = [None, "", "short", "a" * 200, "ab" * 300, some(5000)]
    texts += [some(rng.randint(0, 60)) + rng.choice(shared) + some(rng.randint(0, 60)) + rng.choice(["", *shared]) for _ in range(150)]
    return texts + [texts[9], texts[5][:3000], texts[5][1000:]]


@pytest.mark.parametrize("shard_runs", [2000, 4])
def test_removal_equals_comparing_all_substrings(spark, shard_runs):
    texts = _texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], None, None), (None, texts[8], None, None)]
    expected = Counter((i, *e) for (i, *_), e in zip(rows, _expected([r[1] for r in rows])))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = repeated_passages.remove_repeated_passages(docs, LENGTH, shard_runs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffixes_and_common_prefixes():
    rng = np.random.default_rng(11)
    for count in (1, 9, 400, 3000):
        data = rng.integers(0, 2, count).astype(np.uint8) + 65
        data[count // 2 :] = data[: count - count // 2]
        text = data.tobytes()
        order = repeated_passages.suffix_order(data)
        keys = [text[i:] for i in order]
        assert sorted(order.tolist()) == list(range(count)) and keys == sorted(keys)
        shared = repeated_passages.common_prefixes(data, order, 50, lanes=7)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
            x, y = text[a : a + 50], text[b : b + 50]
            assert shared[b] == next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
