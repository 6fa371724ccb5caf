"""Counts equal a plain reading of the rules, and broken text falls outside the usual range."""

import random
import re
from collections import Counter

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ridewire.llm import tokenizer_fertility as fertility
from ridewire.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, n_words int, language string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def _texts():
    rng = random.Random(6)
    texts = [None, "", " \n\n ", "one", "a\x0bb\x0cc\xa0d e\r\nf", "x y\nx y\n \n \nx y", "été # * 中文 <b> 50%", " ".join("abcdefgh" * 2), "w " * 9]
    for _ in range(150):
        text = "".join(rng.choices(["a", "b", " ", "\n", "cé", "  ", "#"], k=rng.choice([5, 60, 300])))
        texts.append(text + rng.choice(["", text]))
    return texts


def test_counts_and_measures_equal_plain_ones():
    vocabulary = fertility.word_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    texts = _texts()
    got = fertility.measure(pa.array(texts), vocabulary)
    for i, text in enumerate(texts):
        assert [int(got[c][i]) for c in fertility.COUNTS] == _counts(text), repr(text)
        tokens = [t for w in WORD.findall(text or "") for t in model.encode(w)]
        assert got["n_tokens"][i] == len(tokens)
        assert abs(got["byte_share"][i] - sum(map(model.is_byte, tokens)) / max(1, len(tokens))) < 1e-12


def test_verdicts(spark):
    rng = random.Random(7)
    vocabulary = "the of and river stone walking under light morning people between another water house story".split()
    rows = [(i, " ".join(rng.choices(vocabulary, k=150)), "en" if i % 2 else None, 1, "x") for i in range(200)]
    broken = "".join(chr(rng.randint(0x13000, 0x13400)) + rng.choice(" \n") for _ in range(200))  # made up: letters no vocabulary has
    rows += [(900, broken, "en", None, None), (901, None, None, None, None), (902, "few words", "en", None, None), (903, "same " * 99, "en", None, None)]
    got = {r.doc_id: r for r in fertility.judge_documents(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert all(got[i].kept for i in range(200)) and {got[0].language, got[1].language} == {"Latin", "en"}
    assert not got[900].base_failed and not got[900].kept and got[900].byte_share > 0.5
    assert all(got[i].base_failed and not got[i].kept for i in (901, 902, 903))
    assert fertility.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
