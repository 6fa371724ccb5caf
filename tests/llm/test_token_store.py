"""Token ids come back as they went in, and damage is noticed."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewire.llm import range_coder, token_store
from ridewire.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, part string, start int"


@pytest.mark.parametrize("vocabulary, lengths", [(50_257, [1, 5, 3000, 900]), (2, [4000]), (300, [9000, 1]), (50_257, [600] * 3)])
def test_blocks_come_back(vocabulary, lengths):
    rng = np.random.default_rng(12)
    for draw in (lambda n: rng.integers(0, vocabulary, n), lambda n: np.minimum(rng.geometric(0.05, n), vocabulary - 1), lambda n: np.arange(n) % min(7, vocabulary)):
        blocks = [draw(n) for n in lengths]
        codes = range_coder.encode_blocks(blocks, vocabulary)
        for a, b in zip(blocks, range_coder.decode_blocks(codes, lengths, vocabulary), strict=True):
            assert np.array_equal(a, b)
        alone = range_coder.encode_blocks(blocks[:1], vocabulary)
        assert alone[0] == codes[0]


def test_repeating_ids_cost_little():
    block = np.tile(np.random.default_rng(13).integers(0, 50_257, 200), 40)
    assert len(range_coder.encode_blocks([block], 50_257)[0]) < 0.25 * len(block)


def test_rare_ids_that_are_frequent_in_a_block_cost_little():
    rng = np.random.default_rng(16)
    block = rng.permutation(50_257)[np.minimum(rng.geometric(0.05, 4000), 200)]
    shares = np.unique(block, return_counts=True)[1] / len(block)
    entropy = -(shares * np.log2(shares)).sum() * len(block) / 8
    assert len(range_coder.encode_blocks([block], 50_257)[0]) < 1.15 * entropy


def test_the_mix_beats_each_prediction_alone():
    rng = np.random.default_rng(15)
    phrases = [rng.integers(0, 3000, rng.integers(2, 9)) for _ in range(150)]
    block = np.concatenate([phrases[i] for i in np.minimum(rng.geometric(0.03, 1500), 150) - 1])
    sizes = {orders: len(range_coder.encode_blocks([block], 50_257, orders)[0]) for orders in ((), (1,), (2,), (1, 2))}
    assert sizes[1, 2] < min(sizes[()], sizes[(1,)], sizes[(2,)])
    code = range_coder.encode_blocks([block], 50_257, (2,))
    assert np.array_equal(range_coder.decode_blocks(code, [len(block)], 50_257, (2,))[0], block)


def test_store_round_trip(spark, scratch_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(14)
    texts = [None, "", "one", "word " * 20_000] + [" ".join(rng.choices(["some", "été", "words", "\n"], k=rng.randint(1, 90))) for _ in range(200)]
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)] + [(6, "one", None, None), (None, "no id", None, None)]
    rng.shuffle(rows)
    token_store.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), f"{scratch_dir}/store")
    got = sorted(token_store.read_tokens(spark, f"{scratch_dir}/store").collect(), key=lambda r: r.start)
    start = 0
    for r, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damage_and_empty_store(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words to damage", None, None)], SCHEMA)
    token_store.write_tokens(docs, f"{scratch_dir}/whole")
    damaged = F.transform("blocks", lambda b: b.withField("code", F.overlay(b["code"], F.lit(b"\x55"), F.lit(3))))
    spark.read.parquet(f"{scratch_dir}/whole").withColumn("blocks", damaged).write.parquet(f"{scratch_dir}/damaged")
    with pytest.raises(Exception, match="damaged"):
        token_store.read_tokens(spark, f"{scratch_dir}/damaged").collect()
    token_store.write_tokens(docs.limit(0), f"{scratch_dir}/empty")
    assert token_store.read_tokens(spark, f"{scratch_dir}/empty").count() == 0
