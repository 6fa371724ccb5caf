"""Personal data equals what plain matching finds, and words that give it away are taken out.

All addresses, numbers and names are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from ridewire.llm import disclosure

SCHEMA = "doc_id long, text string, entities string, words int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def _plain(text):
    return [(k, m.start(), m.end(), m[0]) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def _texts():
    rng = random.Random(8)
    texts = [None, "", "a@b.c@d.e", "a@b.c_x@d.e", "@a.b a@b a@b.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "é😀 x@y.z 4111 1111-1111 1111", "+1 (555) 010-9999 +1((((", "4111111111111111" * 3]
    for _ in range(400):
        texts.append("".join(rng.choices(["a", "@", ".", "b.c", "1", "25", "+4", " ", "-", "_", "(", "4111111111111111", "é"], k=40)))
    return texts


def test_entities_equal_plain_matching(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())] + [(0, None, None, None), (None, "x@y.z", None, None)]
    got = disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), [tuple(e) for e in r.entities]) for r in got) == sorted((str(i), _plain(t)) for i, t, *_ in rows)
    clean = {r.doc_id: r.clean_text for r in got}
    assert clean[0] is None and clean[1] == "" and clean[6] == "é😀 [email] [card]"
    assert disclosure.sanitise(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_runs_take_linear_time(spark):
    rows = [(1, "a" * 300_000 + " " + "1" * 300_000 + "." * 300_000, None, None)]
    assert disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).select(F.size("entities")).first()[0] == 0


def test_revealing_words_are_removed_and_copies_prove_nothing(spark):
    rng = random.Random(9)
    filler = ["stone", "river", "light", "morning", "walking", "house", "paper", "silver", "garden", "window"]
    some = lambda: " ".join(rng.choices(filler, k=6))
    rows = [(i, some(), None, None) for i in range(300)]
    rows += [(1000 + i, f"{some()} Zelmira writes from zm@example.org {some()}", None, None) for i in range(6)]
    rows += [(2000, "Yesterday Zelmira and Quorvin met", None, None)]
    rows += [(3000 + i, f"Quorvin has the address qv@example.org {filler[0]}", None, None) for i in range(6)]
    got = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(w.kind, w.start, w.end, w.value) for w in got[2000].words] == [("remove", 10, 17, "Zelmira")]
    assert got[2000].clean_text == "Yesterday  and Quorvin met"
    assert all(not got[i].words and got[i].clean_text == rows[i][1] for i in range(300))


def test_nothing_stays_of_overlapping_spans(spark):
    text = "John Smith john.smith@example.org or +4111111111111111 x, éjohn@example.org"
    spans = [("remove", 0, 4), ("remove", 11, 15), ("email", 11, 33), ("phone", 37, 49), ("card", 38, 54), ("generalise", 58, 63), ("email", 59, 75)]
    rows = [(text, [(k, a, b, text[a:b]) for k, a, b in spans])]
    got = spark.createDataFrame(rows, f"text string, spans array<{disclosure.SPAN}>").select(disclosure._clean(F.col("text"), F.col("spans")))
    assert got.first()[0] == " Smith [email] or [phone] x, [email]"


def test_a_revealing_word_that_starts_an_address_leaves_no_part_of_it(spark):
    rng = random.Random(12)
    filler = ["stone", "river", "light", "morning", "walking", "house", "paper", "silver", "garden", "window"]
    some = lambda: " ".join(rng.choices(filler, k=6))
    rows = [(i, some(), None, None) for i in range(300)]
    rows += [(1000 + i, f"{some()} Zelmira Quorvin zelmira.quorvin@example.org {some()}", None, None) for i in range(6)]
    got = {r.doc_id: r.clean_text for r in disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all("[email]" in got[1000 + i] and not re.search("zelmira|quorvin|example", got[1000 + i], re.I) for i in range(6))


def _revealing(spark, texts):
    rng = random.Random(13)
    others = [" ".join(rng.choices(["stone", "river", "light", "morning"], k=6)) + f" {i}" for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(others + texts)], "doc_id long, text string")
    return {r.word: r.action for r in disclosure.revealing_words(disclosure.find_entities(docs), 1.0, 2.0, 3).collect()}


def test_the_same_signature_in_different_texts_counts_for_each(spark):
    signature = "with many kind regards from all of us in the office, Zelmira, zm@example.org, Acme"
    assert _revealing(spark, [f"letter {i} {signature}" for i in range(5)])["zelmira"] == "remove"
    assert "zelmira" not in _revealing(spark, [f"letter {signature}"] * 5)


def test_many_copies_do_not_hide_a_revealing_word(spark):
    texts = [f"{word} Zelmira zm@example.org" for word in ("stone", "river", "light")]
    assert _revealing(spark, texts + texts[:1] * 300)["zelmira"] == "remove"


def test_a_revealing_word_may_stand_anywhere_in_the_text(spark):
    texts = [f"Zelmira Quorvin, senior account manager, phone +1 (555) 010-9999. {'stone river ' * 20} {i}" for i in range(5)]
    found = _revealing(spark, texts + [f"account manager {i}" for i in range(100)])
    assert found["zelmira"] == found["quorvin"] == "remove"


def test_revealing_words_equal_a_count_over_all_texts(spark):
    rng = random.Random(21)
    words, people = [f"{a}{b}" for a in ("mar", "tol", "sil", "gan") for b in ("den", "vor", "lise", "qua", "rin")], ["ada", "bo", "cy"]
    texts = []
    for _ in range(400):
        own = rng.choices(words[:12], k=4)
        if rng.random() < 0.2:
            person = rng.randrange(3)
            own += [f"{people[person]}@house{person}.example", *rng.choices(words[12 + 2 * person : 15 + 2 * person], k=1)]
        elif rng.random() < 0.3:
            own += rng.choices(words[12:], k=1)
        texts.append(" ".join(own))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:50] + [None, ""])], "doc_id long, text string")
    found = disclosure.revealing_words(disclosure.find_entities(docs), 1.0, 2.0, 3)
    expected, distinct = {}, [(t, set(re.findall("[a-z]{3,}", t))) for t in set(texts)]
    for word in {w for _, own in distinct for w in own}:
        holding = [t for t, own in distinct if word in own]
        for i, person in enumerate(people):
            both = sum(f"{person}@house{i}." in t for t in holding)
            if both >= 3 and 4 * both >= len(holding) and word not in f"house{i}.example":
                expected[word] = "remove" if 2 * both >= len(holding) or expected.get(word) == "remove" else "generalise"
    assert {r["word"]: r["action"] for r in found.collect()} == expected and set(expected.values()) == {"remove", "generalise"}


def test_common_words_stay_however_large_the_corpus(spark):
    rng = random.Random(22)
    texts = [f"{rng.random()} {'garden' if i % 50 == 0 else 'stone'}" + (" zm@example.org" if i in (0, 50, 100) else "") for i in range(5_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert disclosure.revealing_words(disclosure.find_entities(docs), 1.0, 2.0, 3).count() == 0
