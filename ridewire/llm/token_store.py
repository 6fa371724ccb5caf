"""Store the token ids of a corpus compactly, in order of document id, and read them back.

The store is a Parquet table, so Spark writes it to any file system and a lost executor
leaves no half-written file. A row holds a run of whole documents: their ids and lengths, and
blocks of coded token ids. Each block can be decoded without the others and carries a
checksum of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewire.llm.range_coder import decode_blocks, encode_blocks
from ridewire.llm.small_tables import broadcast_if_small
from ridewire.llm.vocabulary import text_encoder, tokenizer_file

BLOCK_IDS, ROW_BLOCKS = 8192, 800
BLOCK = pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("code", pa.binary())])
FILE_SCHEMA = (
    "part int, before long, vocabulary int, doc_ids array<long>, doc_lengths array<long>, "
    "blocks array<struct<n:int,crc32:bigint,code:binary>>"
)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write all ids to a new store at ``path``.

    Documents are dealt to tasks by ranges of their id, and lie in ascending order, those
    without an id first. Null and empty texts hold ``end_id`` only; repeated rows are stored
    each time they occur. An empty table gives an empty store.
    """
    file = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(file)
        before = 0

        def row(part: int, doc_ids: list, encoded: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal before
            ids = np.concatenate(encoded)
            blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
            codes = [c for i in range(0, len(blocks), ROW_BLOCKS) for c in encode_blocks(blocks[i : i + ROW_BLOCKS], encoder.size)]
            stored = [{"n": len(b), "crc32": _checksum(b), "code": c} for b, c in zip(blocks, codes)]
            values = (part, before, encoder.size, doc_ids, [len(e) for e in encoded], stored)
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(BLOCK))
            before += len(ids)
            names = ["part", "before", "vocabulary", "doc_ids", "doc_lengths", "blocks"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        doc_ids, encoded, held, part = [], [], 0, 0
        for batch in rows:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.each(batch.column(1), end_id)):
                doc_ids.append(doc_id)
                encoded.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS * ROW_BLOCKS:
                    yield row(part, doc_ids, encoded)
                    doc_ids, encoded, held = [], [], 0
        if doc_ids:
            yield row(part, doc_ids, encoded)

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document of a store.

    ``start`` counts the ids of all documents before it. Every block is decoded and held
    against its checksum; a damaged one raises ValueError. Without ``with_ids``, ids is null.
    """

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                decoded = []
                for i in range(0, len(row["blocks"]), ROW_BLOCKS):
                    blocks = row["blocks"][i : i + ROW_BLOCKS]
                    decoded += decode_blocks([b["code"] for b in blocks], [b["n"] for b in blocks], row["vocabulary"])
                if any(_checksum(ids) != b["crc32"] for ids, b in zip(decoded, row["blocks"])):
                    raise ValueError("a block of token ids is damaged")
                ids, lengths = np.concatenate(decoded).astype(np.int32), np.array(row["doc_lengths"])
                ends = np.cumsum(lengths)
                sums = [_checksum(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["before"] + ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                    lists if with_ids else pa.nulls(len(ends), lists.type),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    rows = F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = stored.select("part", rows.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one short row a written file
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    documents = stored.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
    joined = documents.join(broadcast_if_small(starts), "part")
    return joined.select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32", "ids")
