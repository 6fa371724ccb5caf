"""Raked rates meet all targets together, and documents are sampled at their rates."""

from collections import Counter

import pytest

from ridewire.llm import mixing

SCHEMA = "doc_id long, text string, source string, lang string, rate string, tokens string"


def _docs(spark):
    rows = [(i, "word " * 40, "abc"[min(i % 7, 2)], "en" if i % 3 else "de", "x", None) for i in range(6000)]
    odd = [(1, None, None, None, None, None), (None, "", "a", None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_targets_hold_together(spark):
    sources = spark.createDataFrame([("a", 0.25), ("b", 0.25), ("c", 0.5)], "source string, target double")
    languages = spark.createDataFrame([("de", 0.5), ("en", 0.5)], "language string, target double")
    got = mixing.mix(_docs(spark), budget=0.4, targets={"source": sources, "language": languages}).collect()
    expected, drawn = Counter(), Counter()
    for r in got:
        for value in (r.source, r.language):
            expected[value] += r.rate * r.tokens
            drawn[value] += r.sampled * r.tokens
    total = 0.4 * sum(r.tokens for r in got)
    for value, share in {"a": 0.25, "b": 0.25, "c": 0.5, "de": 0.5, "en": 0.5}.items():
        assert expected[value] == pytest.approx(share * total, rel=0.02)
        assert drawn[value] == pytest.approx(share * total, rel=0.15)
    assert len(got) == 6004 and all(0 <= r.rate <= 1 for r in got)


def test_default_targets_and_empty_table(spark):
    got = mixing.mix(_docs(spark)).collect()
    assert sum(r.rate * r.tokens for r in got) == pytest.approx(0.8 * sum(r.tokens for r in got), rel=0.05)
    assert mixing.mix(_docs(spark).limit(0)).count() == 0
