"""Toxicity scores on held-out texts. All words, insults included, are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ridewire.llm.toxicity import LabelModel, score_toxicity, signs

PLAIN = [a + b + c for a in ("mer", "tol", "sani", "quo") for b in ("da", "li", "ster") for c in ("", "n", "mo", "ris", "que")]
INSULTS = {"en": ["grobnak", "fleeb", "zorkhead"], "de": ["schnurpf" + ending for ending in ("", "en", "er", "ig", "isch")]}


def corpus(n: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.choice([5, 30, 300]))
        toxic = i % 8 == 0
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS["en" if i % 16 else "de"]))
        docs.append((i, " ".join(words).capitalize() + ".", "x", 0.5))
        if i % 3:
            labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = corpus(1_600, 2)
    odd = [(9_001, None, "x", 0.1), (9_002, "", "x", 0.1), (9_003, "grobnak " * 200_000, "x", 0.1), (9_003, "grobnak " * 200_000, "x", 0.1)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, signs string, score double")
    marked = spark.createDataFrame(labels + [(9_001, None), (9_002, 0), (5, 0)], "doc_id long, toxic int")
    found = [tuple(row) for row in score_toxicity(table, marked, F.col("doc_id") % 4 != 2).collect()]
    assert len(found) == len(docs) + len(odd)
    assert all(0 <= score <= 1 for _, score in found)
    scores = dict(found)
    held_out = [i for i in range(len(docs)) if i % 4 == 2]
    assert all((scores[i] >= 0.3) == (i % 8 == 0) for i in held_out)
    assert scores[9_001] == scores[9_002] < 0.3 <= scores[9_003]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({row["score"] for row in score_toxicity(docs, labels).collect()}) == 1
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_posterior_equals_the_rule_of_bayes():
    model = LabelModel(0.2, 0.05, np.array([0.5, 0.1]), np.array([0.01, 0.1]), np.ones(2))
    toxic, other = 0.2 * 0.5 * 0.1, 0.8 * 0.01 * 0.1
    assert np.allclose(model.posterior(np.array([[1, 1], [0, 0]])), [toxic / (toxic + other), 0.05])


def test_signs_are_words_stems_and_patterns():
    assert signs("You are a Fool!!! fools") == {"you", "are", "a", "fool", "fools", "fool-", "<outcry>", "<accusation>"}
    assert signs(None) == signs("") == set()
