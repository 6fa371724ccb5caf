"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns they came with; the last one returns the pieces of the packed sequences. Between
two stages the documents are written as Parquet and read again, so no stage recomputes the
ones before it, and a failed run leaves the finished stages to look at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.llm import disclosure, language_profiles, mixing, packing, simhash
from ridewire.llm.small_tables import broadcast_if_small
from ridewire.sources.tables import cut_lineage, new_staging_dir

# Below this score a text resembles no language that was learned.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a recognisable language; the others get theirs where they have none."""
    profiles = language_profiles.learn_profiles(docs)
    found = language_profiles.identify_languages(docs, profiles, whole_rows=True)
    known = found.where((F.col("lang_pred") != language_profiles.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return _rows_with(known, docs, lang=F.coalesce("row.lang", "lang_pred"))


def _rows_with(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from the struct ``row``, some of them changed; other columns of ``found`` may bear any name."""
    return found.select(*[changed.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id count as one document and stay together, as do rows without one.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    others = cut_lineage(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put labels in the place of personal data and of words that give it away."""
    text = F.col("clean_text")
    return _rows_with(disclosure.sanitise(docs), docs, text=text, n_chars=F.length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares."""
    return mixing.mix(docs).where("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1,024."""
    return packing.pack_documents(docs, max_tokens=1024)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder.

    The table of each stage stays in a new folder below ``spark.checkpoint.dir``.
    """
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_staging_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
