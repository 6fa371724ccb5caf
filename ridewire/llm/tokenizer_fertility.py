"""Quality rules from how a public tokenizer takes a text.

Natural text costs about the same number of tokens a character within one language. Text
that costs many more, falls back to single bytes, or repeats few tokens over and over, is
likely broken, encoded wrongly, or no prose at all. The usual range of each measure is
taken from the corpus itself, per language, or per script where the language isn't known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.vocabulary import PartCache, groups, joined, tokenizer_file
from ridewire.sources.tables import cut_lineage

WINDOW_WORDS = 8
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# Names of Unicode scripts as Java's regular expressions know them.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai", "Hangul", "Hiragana", "Katakana", "Han")


class WordVocabulary:
    """A sentencepiece vocabulary with byte fallback, applied word by word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.is_byte = np.array([model.is_byte(i) for i in range(self.size)])
        self.cache = PartCache(lambda words: joined(model.encode(words, num_threads=1)))


@lru_cache(maxsize=2)
def word_vocabulary(path: str) -> WordVocabulary:
    """The vocabulary of this Python worker; its cache lives as long as the worker."""
    return WordVocabulary(path)


def repeated_words(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word whether it lies in a window of eight that occurs twice or more in its text.

    ``words`` numbers the words, ``text`` the text of each. Windows are compared by 64-bit hashes.
    """
    count = len(words) - WINDOW_WORDS + 1
    covered = np.zeros(len(words) + 1, np.int64)
    if count > 0:
        factors = np.random.default_rng(0).integers(0, 2**63, WINDOW_WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
        hashes = text[:count].astype(np.uint64) * factors[-1]
        for i in range(WINDOW_WORDS):
            hashes += (words[i : i + count].astype(np.uint64) + np.uint64(1)) * factors[i]
        whole = np.flatnonzero(text[:count] == text[WINDOW_WORDS - 1 :])
        order = whole[np.argsort(hashes[whole])]
        same = hashes[order[1:]] == hashes[order[:-1]]
        starts = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW_WORDS, -1)
    return np.cumsum(covered)[:-1] > 0


def measure(texts: pa.Array, vocabulary: WordVocabulary) -> dict[str, np.ndarray]:
    """The counts and measures of each text of one group."""
    count = len(texts)
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(texts)
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    coded, text = words.filter(real).dictionary_encode(), text[real.to_numpy(zero_copy_only=False)]
    numbers = coded.indices.to_numpy()

    def per_text(values: np.ndarray | None = None, at: np.ndarray = text) -> np.ndarray:
        return np.bincount(at, values, count).astype(np.int64)

    lines = pc.split_pattern(texts, "\n")
    with_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    line_text = pc.list_parent_indices(lines).to_numpy()[with_word.to_numpy(zero_copy_only=False)]
    coded_lines = lines.flatten().filter(with_word).dictionary_encode()
    distinct = np.unique(line_text * (len(coded_lines.dictionary) + 1) + coded_lines.indices.to_numpy())

    parts = vocabulary.cache.numbers(coded.dictionary.to_pylist())[numbers]
    ids, lengths = vocabulary.cache.ids(parts)
    vocabulary.cache.trim()
    token_text = np.repeat(text, lengths)
    tokens = per_text(at=token_text)
    used, times = np.unique(token_text * vocabulary.size + ids, return_counts=True)
    owner = used // vocabulary.size
    share = times / np.maximum(tokens, 1)[owner]
    entropy = np.bincount(owner, -share * np.log2(share), count)
    some = np.maximum(tokens, 1)
    chars = per_text(pc.utf8_length(coded.dictionary).to_numpy()[numbers])
    return {
        "n_words": per_text(),
        "word_chars": chars,
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
        "n_dup_lines": per_text(at=line_text) - per_text(at=distinct // (len(coded_lines.dictionary) + 1)),
        "n_repeat_words": per_text(repeated_words(numbers, text)),
        "n_tokens": tokens,
        "chars_per_token": chars / some,
        "byte_share": per_text(vocabulary.is_byte[ids], token_text) / some,
        "token_entropy": entropy / np.log2(np.clip(tokens, 2, vocabulary.size)),
    }


def script_of(text: Column) -> Column:
    """The script that most of the text's letters belong to; null without letters of a known one."""
    counts = [F.struct(F.regexp_count(text, F.lit(rf"\p{{Is{s}}}")).alias("n"), F.lit(s).alias("script")) for s in SCRIPTS]
    most = F.greatest(*counts)
    return F.when(most["n"] > 0, most["script"])


def measure_documents(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(doc_id, language, counts, measures) for every row; language falls back to the script."""
    path = vocabulary or tokenizer_file("piece_bpe_32k.model")
    columns = {c: "long" for c in (*COUNTS, "n_tokens")} | {c: "double" for c in MEASURES}

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            start = 0
            for group in groups(batch.column(2)):
                found = measure(group, word_vocabulary(path))
                keys = [batch.column(i).slice(start, len(group)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(found[c]) for c in columns)], ["doc_id", "language", *columns])
                start += len(group)

    text = F.col(text_col).cast("string")
    language = F.when(F.col(lang_col).isNotNull(), F.col(lang_col).cast("string")).otherwise(script_of(text))
    schema = "doc_id long, language string, " + ", ".join(f"{c} {kind}" for c, kind in columns.items())
    return docs.select(F.col(id_col).cast("long"), language.alias("language"), text.alias("text")).mapInArrow(run, schema)


def usual_values(measured: DataFrame) -> DataFrame:
    """Per language the median of each measure, and how widely it spreads (interquartile range).

    Values are rounded to three decimals first, so a language's quantiles need little memory
    whatever the number of its documents.
    """
    usual = measured.groupBy("language").agg(*[F.percentile(F.round(m, 3), [0.25, 0.5, 0.75]).alias(m) for m in MEASURES])
    columns = [F.struct(F.col(m)[1].alias("median"), F.greatest(F.col(m)[2] - F.col(m)[0], F.lit(0.02)).alias("spread")) for m in MEASURES]
    return usual.select(F.col("language").alias("of"), *[c.alias(f"usual_{m}") for c, m in zip(columns, MEASURES)])


def judge_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    width: float = 3.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Counts, tokenizer measures and verdict of every row of ``docs``.

    ``base_failed`` marks texts with too few words, or too many in repeated windows of eight
    words. ``kept`` is false for them, and for texts outside the usual range of their
    language: too few or too many characters a token, too many single-byte tokens, or too
    low a token entropy (as a share of the highest possible). The range reaches ``width``
    spreads from the median, and further for short texts, which vary more. Words end at ASCII white space.
    A null or empty text has no words and fails. Repeated rows are judged alike. An empty
    table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = cut_lineage(measure_documents(docs, vocabulary, id_col, text_col, lang_col).withColumn("base_failed", failed))
    usual = usual_values(measured.where("not base_failed"))
    reach = F.sqrt(1 + 100 / F.greatest("n_words", F.lit(1))) * width

    def distance(measure: str) -> Column:
        return (F.col(measure) - F.col(f"usual_{measure}.median")) / F.col(f"usual_{measure}.spread")

    outside = (
        (F.abs(distance("chars_per_token")) > reach) | (distance("byte_share") > reach) | (distance("token_entropy") < -reach)
    )
    judged = measured.join(usual, measured["language"].eqNullSafe(usual["of"]), "left")
    kept = ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "language", "n_tokens", *MEASURES)
