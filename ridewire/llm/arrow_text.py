"""Run a function over whole texts, batch by batch, inside the tasks of a DataFrame.

Spark limits a batch by bytes as well as rows, so very long texts make small batches and
a task never holds more than one batch of them. Only a slice of a batch is turned into
Python objects at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_ROWS = 2000


def map_texts(
    docs: DataFrame,
    run: Callable[[list], dict[str, pa.Array]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    as_bytes: bool = True,
    whole_rows: bool = False,
) -> DataFrame:
    """One output row per document: ``run(texts)`` returns the columns of ``schema`` by name.

    Texts arrive as UTF-8 bytes (or ``str``), None where null. Before the new columns comes
    doc_id, or with ``whole_rows`` the struct ``row`` of all columns, which may bear any name.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                key, texts = batch.column(0), batch.column(0).field(place) if whole_rows else batch.column(1)
                texts = texts.cast(pa.binary()) if as_bytes else texts
                yield pa.RecordBatch.from_pydict({name: key, **run(texts.to_pylist())})

    name, place = "row" if whole_rows else "doc_id", docs.columns.index(text_col)
    key = F.struct("*").alias("row") if whole_rows else F.col(id_col).alias("doc_id")
    rows = docs.select(key) if whole_rows else docs.select(key, F.col(text_col).cast("string"))
    return rows.mapInArrow(batches, T.StructType([rows.schema[0], *T.StructType.fromDDL(schema)]))
