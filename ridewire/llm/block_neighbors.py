"""Nearest neighbours by cosine: a matrix join over blocks of vectors, with int8 tiles.

Queries and candidates are gathered into blocks of bounded size, and every query block
meets every candidate block once, in a tile. A tile multiplies the vectors rounded to 8
bits. How far rounding can shift a cosine is known for each vector, so only pairs that may
still be among the nearest are computed again, in double precision on the original
vectors. The result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.sources.tables import cut_lineage

RESULT = "query_id long, vec_id long, score double"
# Pairs computed in double precision at once.
EXACT_PAIRS = 100_000


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the distinct rows with an id and a finite vector that is not zero."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        "id is not null and v is not null"
    ).where(finite & F.exists(v, lambda x: x != 0)).distinct()


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors rounded to 8 bits: whole numbers, scales, and the length of what rounding took away."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query id, id, cosine) of the ``k`` nearest candidates of each query in one tile."""
    query_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
    a, a_scale, a_lost = quantise(queries / query_norms[:, None])
    b, b_scale, b_lost = quantise(candidates / norms[:, None])
    # Products of 8-bit numbers add up exactly in single precision for up to 1,040 components, else in double.
    exact = np.float32 if queries.shape[1] <= 1040 else np.float64
    cosine = (a.astype(exact) @ b.astype(exact).T) * a_scale[:, None] * b_scale
    error = a_lost[:, None] + (1 + a_lost[:, None]) * b_lost + 1e-9
    cosine[query_ids[:, None] == ids] = -np.inf
    lowest = cosine - error
    kept = min(k, len(ids))
    bar = np.partition(lowest, len(ids) - kept, axis=1)[:, len(ids) - kept]
    rows, columns = np.nonzero((cosine + error >= bar[:, None]) & np.isfinite(cosine))
    scores = np.concatenate([np.zeros(0)] + [
        (queries[r] * candidates[c]).sum(axis=1) / (query_norms[r] * norms[c])
        for r, c in ((rows[i : i + EXACT_PAIRS], columns[i : i + EXACT_PAIRS]) for i in range(0, len(rows), EXACT_PAIRS))
    ])
    found, ends = [], np.searchsorted(rows, np.arange(len(query_ids) + 1))
    for q, (start, stop) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        pairs = zip((-scores[start:stop]).tolist(), ids[columns[start:stop]].tolist())
        found += [(int(query_ids[q]), i, -s) for s, i in heapq.nsmallest(k, pairs)]
    return found


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """The vectors gathered into about ``size`` to a block; blocks hold vectors of one length."""
    count = max(1, math.ceil(rows.count() / size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    packed = rows.groupBy(block.alias(f"{name}_block"), F.size("v").alias("width")).agg(
        F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("v")).alias(f"{name}_vectors")
    )
    return packed, count


def nearest_neighbors(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = 1024,
    candidate_block: int = 4096,
) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by cosine.

    ``is_query`` is a SQL condition on ``id`` that picks the queries. Returns query_id, rank
    (from 1), vec_id and score, nearest first and ties to the smaller vec_id; fewer rows
    where there are fewer candidates. Rows without an id, and vectors that are null, empty,
    zero, or hold a null or non-finite component take no part; vectors are compared with
    those of their own length; a repeated row counts once. Of equal vectors only the k + 1
    smallest ids can be in a result, so only they are compared: a large group of copies
    costs no more than a small one. An empty table gives an empty result.
    """
    usable = cut_lineage(usable_vectors(vectors, id_col, vector_col))
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    candidates, count = _blocks(usable.withColumn("place", place).where(F.col("place") <= k + 1).select("id", "v"), candidate_block, "c")
    queries, _ = _blocks(usable.where(is_query), query_block, "q")
    asked = queries.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    # Spark takes the size before explode() for the size of a side, and would broadcast all copies of the query blocks.
    tiles = asked.hint("merge").join(candidates, ["c_block", "width"]).select("width", "q_ids", "q_vectors", "c_ids", "c_vectors")

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i in range(batch.num_rows):
                width = batch.column(0)[i].as_py()
                q_ids, q, c_ids, c = (batch.column(j)[i].values.to_numpy() for j in range(1, 5))
                found = nearest_in_tile(q_ids, q.reshape(-1, width), c_ids, c.reshape(-1, width), k)
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    ["query_id", "vec_id", "score"],
                )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = tiles.mapInArrow(search, RESULT).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
