"""Distributed decode of activity files with ``mapInArrow``.

Each task reads Arrow batches of (rider_id, file_name, path, content), decodes the
files one by one with ``ridewire.sources.fit`` and emits Arrow batches of a single
flat schema: one *status row* per file (``status`` set, sample columns null) plus,
for a file that loads, one *sample row* per record message (``status`` null). One pass
thus yields both the quarantine list and the samples; split them with
``decoded_samples`` and ``decoded_status``, and persist or stage the decoded frame
when both are used so files are not decoded twice.

File bytes travel to Python once; only the six sample fields come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewire.sources.fit import STATUS_ERROR, STATUS_LOADED, DecodedFile, decode_activity
from ridewire.sources.tables import RAW_SAMPLE_COLUMNS

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("rider_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("heart_rate", T.LongType()),
        T.StructField("power", T.LongType()),
        T.StructField("cadence", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("enhanced_speed", T.DoubleType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("rider_id", pa.int64()),
        ("file_name", pa.string()),
        ("path", pa.string()),
        ("status", pa.string()),
        ("n_records", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("heart_rate", pa.int64()),
        ("power", pa.int64()),
        ("cadence", pa.int64()),
        ("speed", pa.float64()),
        ("enhanced_speed", pa.float64()),
    ]
)

# Rows per emitted Arrow batch; a 4-hour ride is about 14 400 rows.
_OUTPUT_BATCH_ROWS = 65536
# Files have two parts each: a status row and their samples.
_OUTPUT_BATCH_PARTS = 16


def _rows(n: int, **columns: object) -> pa.RecordBatch:
    """``n`` rows with the given columns, each an array or one value for all rows; the others are null."""
    arrays = []
    for own in _ARROW_SCHEMA:
        value = columns.get(own.name)
        if own.name == "timestamp" and value is not None:
            value = value.cast(pa.timestamp("s")).cast(pa.timestamp("us")).cast(own.type)
        if value is None:
            value = pa.nulls(n, own.type)
        arrays.append(value if isinstance(value, pa.Array) else pa.repeat(pa.scalar(value, own.type), n))
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch], any_device: bool) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        files = zip(*[batch.column(name).to_pylist() for name in ("rider_id", "file_name", "path")], batch.column("content"))
        for rider, name, path, content in files:
            try:
                decoded = decode_activity(content.as_py(), any_device)
            except Exception as exc:  # one unreadable file must not fail the task
                decoded = DecodedFile(STATUS_ERROR, detail=f"unreadable: {type(exc).__name__}")
            file = {"rider_id": rider, "file_name": name, "path": path}
            pending.append(_rows(1, **file, status=decoded.status, n_records=decoded.n_records))
            if decoded.status == STATUS_LOADED:
                pending.append(_rows(decoded.n_records, **file, **decoded.arrays))
            if sum(rows.num_rows for rows in pending[-2:]) >= _OUTPUT_BATCH_ROWS or len(pending) >= _OUTPUT_BATCH_PARTS:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def decode_files(files: DataFrame, any_device: bool = False) -> DataFrame:
    """Decode every file of a manifest with content into status rows and sample rows.

    ``files`` needs rider_id, file_name, path and content. Files are independent, so
    the job is embarrassingly parallel over the input partitions; nothing shuffles.
    ``any_device`` also loads files that lack sensors or hold several recordings.
    """
    decode = partial(_decode_batches, any_device=any_device)
    return files.select("rider_id", "file_name", "path", "content").mapInArrow(decode, DECODED_SCHEMA)


def decoded_samples(decoded: DataFrame) -> DataFrame:
    """Sample rows of loaded files in the raw table's eight-column layout."""
    return decoded.where(F.col("status").isNull()).select(*RAW_SAMPLE_COLUMNS)


def decoded_status(decoded: DataFrame) -> DataFrame:
    """One row per file: rider_id, file_name, path, status, n_records (0 unless loaded)."""
    return decoded.where(F.col("status").isNotNull()).select(
        "rider_id", "file_name", "path", "status", F.col("n_records").cast("bigint")
    )
