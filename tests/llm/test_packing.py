"""Packed sequences hold every id once, and the cuts are the cheapest ones."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridewire.llm import packing
from ridewire.llm.vocabulary import TextEncoder, tokenizer_file

# Made-up texts with every kind of white space that could change how words are split.
ODD_TEXTS = [
    None, "", " ", "  \n\n x", "a  b   c\t\td \n e", "tail  ", "don't we'll\u3000x  y", "\x1c a\x1f b", "a\xa0  b\x85 c", "<|endoftext|> x",
    "été à   la 中文 текст  12,345 --!! ", "\r\n\x0b\x0c z", "x" * 5000,
]


TOKENIZER = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


def _whole(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]


def test_ids_equal_those_of_the_whole_text(monkeypatch):
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("ab é.'\n\t 1!\xa0 ", k=60)) for _ in range(300)]
    texts += ["".join(rng.choices(["ab", " ", "\n", " c"], k=9)) for _ in range(500)]
    for size in (8_000_000, 100):
        monkeypatch.setattr("ridewire.llm.vocabulary.GROUP_BYTES", size)
        for text, ids in zip(texts, encoder.each(pa.array(texts), 0), strict=True):
            assert ids.tolist() == _whole(text), repr(text)


def test_cuts_have_the_smallest_cost():
    rng = random.Random(2)
    for _ in range(60):
        places = np.cumsum([0] + [rng.randint(1, 9) for _ in range(rng.randint(1, 9))])
        penalties = np.array([rng.choice([0, 2, 5]) for _ in places], float)

        def cost(cuts):
            return sum(12 - (places[b] - places[a]) + penalties[b] for a, b in zip(cuts, cuts[1:]))

        def cheapest(i):
            rest = [j for j in range(i + 1, len(places)) if places[j] - places[i] <= 12]
            return min((12 - (places[j] - places[i]) + penalties[j] + cheapest(j) for j in rest), default=0)

        cuts = packing.choose_cuts(places, penalties, 12)
        assert cuts[0] == 0 and cuts[-1] == len(places) - 1 and cost(cuts) == pytest.approx(cheapest(0))
        assert all(places[b] - places[a] <= 12 for a, b in zip(cuts, cuts[1:]))


def test_every_id_lies_in_one_piece(spark, monkeypatch):
    texts = ODD_TEXTS + ["A sentence of words. " * n for n in (1, 5, 40, 700)]
    rows = [(i if i != 4 else None, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack_documents(docs, max_tokens=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for i, text, _ in rows:
        whole = _whole(text)
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == whole * (2 if i == 3 else 1) and {p.doc_tokens for p in own} == {len(whole)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))] and sum(p.length for p in own) <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0
