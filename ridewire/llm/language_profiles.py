"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams, most frequent first. A
document gets a profile of the same kind. The distance to a language is how far the
document's n-grams are out of place in that language's list, and the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ridewire.llm.arrow_text import map_texts

UNKNOWN = "und"
SPACE = 1  # a code point that is no letter
# N-grams are counted in sections of about this many characters, which bounds memory.
SECTION_CHARS = 200_000


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def sections(text: str) -> Iterator[str]:
    """The text in sections that end after a character that is no letter."""
    start = 0
    while start < len(text):
        stop = start + SECTION_CHARS
        while stop < len(text) and text[stop - 1].isalpha():
            stop += 1
        yield text[start:stop]
        start = stop


def grams(text: str) -> np.ndarray:
    """Every n-gram of one to three letters, as a number; the space around a word counts as a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.concatenate([[SPACE], np.where(_is_letter()[points], points, SPACE), [SPACE]])
    points = points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]
    letter = points != SPACE
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[letter[1:-1]]
    return np.concatenate([points[letter], pairs, triples])


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text, ascending, and how often each occurs."""
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for section in sections(text):
        more, n = np.unique(grams(section), return_counts=True)
        if len(found):
            more, place = np.unique(np.concatenate([found, more]), return_inverse=True)
            n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        found, counts = more, n
    return found, counts


def profile(text: str | None, size: int) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first, ties by the smaller number."""
    found, counts = count_grams(text or "")
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = 300, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, gram, rank) of the ``size`` most frequent n-grams of each language, over all of ``docs``.

    Rows without a language or text are left out.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for lang in batch.column(0).unique():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                found, counts = count_grams("\n".join(texts.to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found), pa.array(counts)], ["lang", "gram", "n"]
                )

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = known.where("lang is not null and text is not null").mapInArrow(count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).select("lang", "gram", rank.alias("rank")).where(F.col("rank") < size)


class Profiles:
    """Learned profiles as one table of ranks: a row for each language, a column for each n-gram."""

    def __init__(self, rows: list[Row], size: int):
        self.size, self.langs = size, sorted({r.lang for r in rows})
        self.grams = np.unique(np.array([r.gram for r in rows], np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), size, np.int64)
        row = {lang: i for i, lang in enumerate(self.langs)}
        for r in rows:
            self.ranks[row[r.lang], np.searchsorted(self.grams, r.gram)] = r.rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for its very profile, 0 where no n-gram is known."""
        own = profile(text, self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        place = np.searchsorted(self.grams, own)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, place]
        distances = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(distances))
        return self.langs[best], float(1 - distances[best] / (self.size * len(own)))


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    size: int = 300,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_rows: bool = False,
) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; with ``whole_rows`` the struct ``row`` instead of the id.

    ``profiles`` comes from ``learn_profiles`` with the same ``size``; it holds ``size`` rows
    a language, so it fits in every task. A text that is null or has no letters is ``und``
    with score 0, as is every text if no profile was learned. Ties go to the language that
    comes first by name. An empty table gives an empty result.
    """
    learned = Profiles(profiles.collect(), size)

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        found = [learned.nearest(t) for t in texts]
        return {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

    return map_texts(docs, run, "lang_pred string, score double", id_col, text_col, as_bytes=False, whole_rows=whole_rows)
