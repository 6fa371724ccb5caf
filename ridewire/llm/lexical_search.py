"""Ranked full-text search over K2-treaps.

The index is cut into blocks of documents. A block is a grid with a row per term and a
column per document; a cell holds how much the term counts in the document, its impact. The
grid is stored as a quadtree that leaves out empty quadrants and keeps the greatest impact
of each other one. To answer a query, the paths of its terms' rows descend the tree
together over ranges of documents. The impacts on the way add up to a bound on any score
below, so the most promising ranges are opened first, and a range that can't reach the best
results found so far is never opened.

Every document is searched, and scores are whole numbers, so results are exact.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import count
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewire.sources.tables import cut_lineage

# Term characters are ASCII letters and digits and everything beyond ASCII. In UTF-8 the
# latter are bytes from 128 on, so bytes can be folded one by one.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PIECE_BYTES = 1 << 20

# A block is closed when it holds this many cells or documents.
BLOCK_CELLS, BLOCK_DOCUMENTS = 1 << 20, 1 << 16
# Impacts in the tree are rounded up to one of these steps, so a node's takes one byte.
STEPS = np.ceil(2.0 ** (np.arange(256) / 12)).astype(np.int64)
# Ranges of documents opened at once, and (item, term) pairs searched for at once.
RANGES_AT_ONCE, PAIRS_AT_ONCE = 64, 1_000_000

BLOCK_SCHEMA = "n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, terms binary, doc_counts binary, tree array<binary>, cells binary"


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term of a UTF-8 text, A-Z lower-cased. Long texts are read in pieces."""
    counts, at = Counter(), 0
    while at < len(text):
        folded = text[at : at + PIECE_BYTES].translate(FOLD)
        end = len(folded) if at + PIECE_BYTES >= len(text) else folded.rfind(b" ") + 1
        if not end:  # a term longer than a piece: take up to its end
            rest = text[at:].translate(FOLD)
            end = rest.find(b" ") + 1 or len(rest)
            folded = rest
        counts.update(folded[:end].split())
        at += end
    return counts


def impact(occurrences: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score per unit of its weight: more for frequent terms and short documents."""
    relative = 50 + 50 * lengths * n_docs // n_terms
    return 1_000_000_000 * occurrences // np.maximum(1000 * occurrences + 20 * relative, 1)


def term_weight(n_docs: int, documents: int) -> int:
    """Weight of a term that ``documents`` of ``n_docs`` hold."""
    return floor(1000 * log((2 * n_docs + 2) / (2 * documents + 1)))


def _interleave(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Quadtree paths of cells: two bits a level, row before column."""
    path = np.zeros(len(rows), np.int64)
    for bit in range(height):
        path |= ((rows >> bit) & 1) << (2 * bit + 1) | ((columns >> bit) & 1) << (2 * bit)
    return path


def build_tree(paths: np.ndarray, impacts: np.ndarray, height: int) -> list[bytes]:
    """Levels of the tree from the leaves' parents up: for each node its quadrants in use, then its step."""
    levels, steps = [], np.searchsorted(STEPS, impacts).astype(np.uint8)
    for _ in range(height):
        parents = paths >> 2
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        used = np.bitwise_or.reduceat((1 << (paths & 3)).astype(np.uint8), first)
        steps = np.maximum.reduceat(steps, first)
        levels.append(used.tobytes() + steps.tobytes())
        paths = parents[first]
    return levels


def _block(ids: list, terms: list[bytes], documents: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int) -> pa.RecordBatch:
    """One block of the index, from the places in ``terms`` and the occurrences of each document's terms.

    Documents stand by length and terms by frequency, so that like impacts lie together.
    """
    lengths = np.array([occurrences.sum() for _, occurrences in documents], np.int64)
    order = np.argsort(lengths, kind="stable")
    codes = np.concatenate([documents[i][0] for i in order])
    occurrences = np.concatenate([documents[i][1] for i in order]).astype(np.int64)
    columns = np.repeat(np.arange(len(order)), [len(documents[i][0]) for i in order])
    doc_counts = np.bincount(codes, minlength=len(terms))
    by_frequency = np.argsort(-doc_counts, kind="stable")
    row_of = np.empty_like(by_frequency)
    row_of[by_frequency] = np.arange(len(by_frequency))
    height = max(len(row_of) - 1, len(order) - 1, 1).bit_length()
    paths = _interleave(row_of[codes], columns, height)
    leaves = np.argsort(paths)
    impacts = impact(occurrences, lengths[order][columns], n_docs, n_terms)
    row = {
        "n_docs": n_docs,
        "n_terms": n_terms,
        "doc_ids": [ids[i] for i in order],
        "lengths": lengths[order].tolist(),
        "terms": b" ".join(terms[i] for i in by_frequency),
        "doc_counts": doc_counts[by_frequency].astype(np.int32).tobytes(),
        "tree": build_tree(paths[leaves], impacts[leaves], height),
        "cells": occurrences[leaves].astype(np.int32).tobytes(),
    }
    return pa.RecordBatch.from_pydict({name: pa.array([value]) for name, value in row.items()})


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index the whole text of every row of ``docs`` and write the index as a Parquet table at ``path``.

    Ids are long numbers and should be unique. Null texts and texts without a term can't be
    found and are left out; other columns are ignored. An empty table gives an empty index.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    terms = F.regexp_count("text", F.lit(TERM)).cast("long")
    totals = texts.select(terms.alias("terms")).agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()
    n_docs, n_terms = int(totals[0]), int(totals[1])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, documents, cells = [], {}, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                own = term_counts(text.as_py() or b"")
                if own:
                    ids.append(doc_id)
                    codes = np.fromiter((places.setdefault(term, len(places)) for term in own), np.int32, len(own))
                    documents.append((codes, np.fromiter(own.values(), np.int32, len(own))))
                    cells += len(own)
                if cells >= BLOCK_CELLS or len(ids) >= BLOCK_DOCUMENTS:
                    yield _block(ids, list(places), documents, n_docs, n_terms)
                    ids, places, documents, cells = [], {}, [], 0
        if ids:
            yield _block(ids, list(places), documents, n_docs, n_terms)

    texts.mapInArrow(build, BLOCK_SCHEMA).write.parquet(path)


class Block:
    """A stored block, unpacked for searching."""

    def __init__(self, row: dict, wanted: set[bytes]) -> None:
        self.doc_ids, self.lengths = np.array(row["doc_ids"]), np.array(row["lengths"], np.int64)
        self.rows = {term: i for i, term in enumerate(row["terms"].split()) if term in wanted}
        self.n_docs, self.n_terms = row["n_docs"], row["n_terms"]
        # One more node a level stands for all empty quadrants.
        self.cells = np.append(np.frombuffer(row["cells"], np.int32), 0).astype(np.int64)
        self.levels = []
        for level in row["tree"]:
            used, steps = np.frombuffer(level, np.uint8).reshape(2, -1)
            first = np.append(0, np.cumsum(np.bitwise_count(used), dtype=np.int64))
            self.levels.append((np.append(used, 0), first, np.append(STEPS[steps], 0).astype(np.float64)))

    def search(self, terms: list[tuple[bytes, int]], top: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the block's best documents for the weighted terms into ``best`` (scores, ids), greatest first."""
        found = [(self.rows[term], weight) for term, weight in terms if term in self.rows]
        if not found:
            return best
        rows, weights = np.array(found, np.int64).T
        height, order = len(self.levels), count()
        # Open ranges: least bound first as heap keys are negative; each entry holds several ranges of one level.
        heap = [(-np.inf, next(order), height, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.array([np.inf]))]
        while heap:
            _, _, level, ranges, nodes, bounds = heapq.heappop(heap)
            open_ = bounds >= (best[0][-1] if len(best[0]) == top else 1)
            if not open_.any():
                continue
            ranges, nodes = ranges[open_], nodes[open_]
            used, first, _ = self.levels[level - 1]
            below = len(self.cells) - 1 if level == 1 else len(self.levels[level - 2][0]) - 1
            half = 2 * ((rows >> (level - 1)) & 1)
            masks, start = used[nodes], first[nodes]
            halves = []
            for side in (0, 1):
                bit = 1 << (half + side)
                halves.append(np.where(masks & bit, start + np.bitwise_count(masks & (bit - 1)), below).astype(np.int64))
            ranges, nodes = np.concatenate([2 * ranges, 2 * ranges + 1]), np.concatenate(halves)
            if level == 1:
                inside = (nodes != below).any(axis=1)
                best = self._merge(ranges[inside], self.cells[nodes[inside]], weights, top, best)
                continue
            bounds = self.levels[level - 2][2][nodes] @ weights.astype(np.float64)
            by_bound = np.argsort(-bounds)
            for at in range(0, len(by_bound), RANGES_AT_ONCE):
                part = by_bound[at : at + RANGES_AT_ONCE]
                if bounds[part[0]] > 0:
                    heapq.heappush(heap, (-bounds[part[0]], next(order), level - 1, ranges[part], nodes[part], bounds[part]))
        return best

    def _merge(self, columns: np.ndarray, occurrences: np.ndarray, weights: np.ndarray, top: int, best: tuple) -> tuple[np.ndarray, np.ndarray]:
        scores = impact(occurrences, self.lengths[columns][:, None], self.n_docs, self.n_terms) @ weights
        columns, scores = columns[scores > 0], scores[scores > 0]
        scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], self.doc_ids[columns]])
        first = np.lexsort((ids, -scores))[:top]
        return scores[first], ids[first]


def _weights(index: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """Weights of the wanted terms, from the numbers of documents that hold them."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, doc_counts in zip(batch.column(0), batch.column(1)):
                numbers = np.frombuffer(doc_counts.as_py(), np.int32)
                own = [(term, int(numbers[i])) for i, term in enumerate(terms.as_py().split()) if term in wanted]
                yield pa.RecordBatch.from_pydict({"term": [t for t, _ in own], "documents": [n for _, n in own]}, pa.schema([("term", pa.binary()), ("documents", pa.int64())]))

    totals = index.select("n_docs").first()
    counted = index.select("terms", "doc_counts").mapInArrow(held, "term binary, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    return {bytes(row["term"]): term_weight(totals["n_docs"], row["n"]) for row in counted.collect()}


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct (item_id, term) pairs of the items; rows with the same id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, term) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()) for term in term_counts(text or b"")]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in pairs], pa.int64()), pa.array([t for _, t in pairs], pa.binary())], names=["item_id", "term"])

    texts = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(split, "item_id long, term binary").distinct()


def search(spark: SparkSession, path: str, items: DataFrame, top: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``top`` best documents of the index at ``path`` for each item: item_id, rank (from 1), doc_id, score.

    A document's score adds up weight times impact over the distinct terms of the item's whole
    text; documents that share no term with it are not results. Equal scores go by
    ascending doc_id. Items without text or terms have no results, and rows with the same
    item_id, null included, count as one item. Many items are searched for in several passes over the index.
    """
    index = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    pairs = cut_lineage(_item_terms(items, id_col, text_col))
    passes = pairs.count() // PAIRS_AT_ONCE + 1
    found = None
    for number in range(passes if index.limit(1).count() else 0):
        terms: dict[int | None, list[bytes]] = {}
        for row in pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            terms.setdefault(row["item_id"], []).append(bytes(row["term"]))
        weights = _weights(index, {term for own in terms.values() for term in own})
        weighted = {item: [(term, weights[term]) for term in own if term in weights] for item, own in terms.items()}

        def look(batches: Iterator[pa.RecordBatch], weighted: dict = weighted, wanted: frozenset = frozenset(weights)) -> Iterator[pa.RecordBatch]:
            best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in weighted}
            for batch in batches:
                for i in range(batch.num_rows):
                    block = Block(batch.slice(i, 1).to_pylist()[0], wanted)
                    best = {item: block.search(weighted[item], top, own) for item, own in best.items()}
            for item, (scores, ids) in best.items():
                columns = [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

        part = index.mapInArrow(look, "item_id long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
