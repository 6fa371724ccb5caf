"""Profiles equal plain counting, and held-out documents get their language."""

from collections import Counter

from pyspark.sql import functions as F

from ridewire.llm import jobs, language_profiles


def _number(gram):
    number = 0
    for c in gram:
        number = number << 21 | (1 if c == " " else ord(c))
    return number


def _plain(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = [f" {w} " for w in words]
    counts = Counter(c for w in words for c in w)
    counts.update(w[i : i + 2] for w in padded for i in range(len(w) - 1))
    counts.update(w[i : i + 3] for w in padded for i in range(len(w) - 2))
    return {_number(g): n for g, n in counts.items()}


def test_counts_equal_plain_counting(monkeypatch):
    text = "Élan vital, it's 3 o'clock.\nJa nee! 中文 x " * 5
    for size in (1_000_000, 10):
        monkeypatch.setattr(language_profiles, "SECTION_CHARS", size)
        for t in (text, "", "...", "a"):
            found, counts = language_profiles.count_grams(t)
            assert dict(zip(found.tolist(), counts.tolist())) == _plain(t)


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    got = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, count = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.95


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    known = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (3, None, "fr", "x"), (4, "no label", None, "x")]
    rows = [(1, None, None, None), (2, "", None, None), (3, "123 !!", None, None), (4, "the dog", None, None), (4, "the dog", None, None), (None, "die Katze " * 200_000, None, None)]
    profiles = language_profiles.learn_profiles(spark.createDataFrame(known, schema))
    docs = spark.createDataFrame(rows, schema)
    got = [(r.doc_id, r.lang_pred) for r in language_profiles.identify_languages(docs, profiles).collect()]
    assert sorted(got, key=str) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de")]
    nothing = language_profiles.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_profiles.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_profiles.identify_languages(docs.limit(0), profiles).count() == 0
