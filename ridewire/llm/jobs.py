"""The operators of this package applied to a data folder, with production parameters.

Each function takes ``(spark, data_dir)``, reads whole tables from the folder and returns
one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.llm import (
    block_neighbors,
    disclosure,
    language_profiles,
    lexical_search,
    mixing,
    packing,
    repeated_passages,
    simhash,
    token_store,
    tokenizer_fertility,
    toxicity,
    virtual_slots,
)
from ridewire.sources.tables import new_staging_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, up to four differing bits."""
    return simhash.near_duplicate_groups(_documents(spark, data_dir), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of at most 1,024 tokens, in stored order."""
    return packing.pack_documents(_documents(spark, data_dir), max_tokens=1024).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards of near-equal bytes; the slot map is a new table in the shared folder."""
    map_path = f"{new_staging_dir(spark, 'slot-map')}/slots"
    shards = virtual_slots.shard_documents(spark, _documents(spark, data_dir), map_path, shards=8)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every vector whose id is divisible by 50."""
    return block_neighbors.nearest_neighbors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 50 = 0", k=5)


def tokenizer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts, tokenizer measures and the keep-or-drop verdict of every document."""
    return tokenizer_fertility.judge_documents(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of the labelled ones.

    Documents whose id has a CRC-32 divisible by five are held out, to measure accuracy on.
    """
    documents = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_profiles.learn_profiles(documents.where(~held_out))
    return language_profiles.identify_languages(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data and revealing words of every document."""

    def listed(spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = disclosure.sanitise(_documents(spark, data_dir))
    base = F.sha2(F.array_join(listed("entities"), ",").cast("binary"), 256)
    every = F.array_join(F.concat(listed("entities"), listed("words")), ",")
    return found.select("doc_id", *[count(k) for k in disclosure.PATTERNS], base.alias("base_sha256"), every.alias("spans"))


def calibrated_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling rate and decision of every document, raked to source, language and topic targets."""
    return mixing.mix(_documents(spark, data_dir)).drop("row")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    left = repeated_passages.remove_repeated_passages(_documents(spark, data_dir), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new store in the shared folder, and account for what it holds."""
    path = f"{new_staging_dir(spark, 'tokens')}/store"
    token_store.write_tokens(_documents(spark, data_dir), path)
    return token_store.read_tokens(spark, path, with_ids=False).drop("ids")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 with remainder two by four are held out, to measure accuracy on.
    """
    documents, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity.score_toxicity(documents, labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark passage; the index is a new table in the shared folder."""
    index = f"{new_staging_dir(spark, 'lexical-index')}/blocks"
    lexical_search.write_index(_documents(spark, data_dir), index)
    return lexical_search.search(spark, index, spark.read.parquet(f"{data_dir}/benchmark.parquet"), top=50)
