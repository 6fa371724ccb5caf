"""Pack documents into fixed-length training sequences without changing their order.

The token ids of the documents form one stream. A dynamic programme chooses where to cut
it into windows of at most ``max_tokens`` ids, at ends of documents or sentences, so that
padding plus penalties for truncated documents is smallest. The best cut before each
position is the minimum over a sliding range, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.vocabulary import text_encoder, tokenizer_file

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)
# A stream is cut for good once it has this many ids, so memory doesn't grow with the partition.
SECTION_IDS = 1_000_000


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id whether its text ends a sentence or a line."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    return np.array([t.rstrip(" \"')").endswith((".", "!", "?", "\n", "。", "！", "？")) for t in texts])


def choose_cuts(places: np.ndarray, penalties: np.ndarray, max_tokens: int) -> list[int]:
    """Indexes of the places to cut at, the first and the last included.

    ``places`` are ascending positions in the stream, no further apart than ``max_tokens``.
    The cost of a window is its padding plus the penalty of the place where it ends.
    """
    at, penalty = places.tolist(), penalties.tolist()
    cost, before = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(float(at[0]), 0)])  # ascending keys: cost of a place plus its position
    for j in range(1, len(at)):
        while at[j] - at[queue[0][1]] > max_tokens:
            queue.popleft()
        best, before[j] = queue[0]
        cost[j] = best + max_tokens - at[j] + penalty[j]
        key = cost[j] + at[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def pack_section(
    lengths: np.ndarray, ids: np.ndarray, ends: np.ndarray, max_tokens: int, sentence_penalty: float, inner_penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut one section of the stream: (document index, window index, begin, end) of each piece."""
    stops = np.cumsum(lengths)
    penalties = np.full(len(ids) + 1, np.inf)
    penalties[1:][ends[ids]] = sentence_penalty
    penalties[0] = 0
    penalties[stops] = 0
    # Long sentences may be cut inside, at places close enough to leave little padding.
    spacing = max(1, max_tokens // 16)
    known = np.flatnonzero(np.isfinite(penalties))
    for i in np.flatnonzero(np.diff(known) > 4 * spacing).tolist():
        penalties[known[i] + spacing : known[i + 1] : spacing] = inner_penalty
    places = np.flatnonzero(np.isfinite(penalties))
    cuts = places[choose_cuts(places, penalties[places], max_tokens)]
    bounds = np.union1d(cuts, stops)
    begin, end = np.concatenate([[0], bounds[bounds > 0][:-1]]), bounds[bounds > 0]
    return np.searchsorted(stops, begin, "right"), np.searchsorted(cuts, begin, "right") - 1, begin, end


def pack_documents(
    docs: DataFrame,
    max_tokens: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
    sentence_penalty: float = 8.0,
    inner_penalty: float = 64.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of all documents, each with its sequence and place there.

    Returns, per piece: doc_id, start (ids of the document before it), length, ids_crc32 (of
    its little-endian 32-bit ids), doc_tokens, sequence_id, offset (place in the sequence)
    and ids. Each id of a document, ``end_id`` last, lies in exactly one piece. Documents
    keep the order in which the table stores them, so nothing is shuffled; every input
    partition starts a new sequence. Null and empty texts hold ``end_id`` only. A repeated
    row is packed each time it occurs. An empty table gives an empty result.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = text_encoder(path), sentence_ends(path)
        sequence = 0

        def flush(doc_ids: list, encoded: list[np.ndarray], partition: int) -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ids = np.concatenate(encoded)
            doc, window, begin, end = pack_section(lengths, ids, ends, max_tokens, sentence_penalty, inner_penalty)
            first = np.concatenate([[True], window[1:] != window[:-1]])
            window_begin = begin[np.maximum.accumulate(np.where(first, np.arange(len(begin)), 0))]
            raw = memoryview(ids.astype("<u4").tobytes())
            result = {
                "doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(doc)),
                "start": begin - (np.cumsum(lengths) - lengths)[doc],
                "length": end - begin,
                "ids_crc32": np.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())], np.int64),
                "doc_tokens": lengths[doc],
                "sequence_id": (partition << 40) + sequence + window,
                "offset": begin - window_begin,
                "ids": pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids, pa.int32())),
            }
            sequence += int(window[-1]) + 1
            return pa.RecordBatch.from_pydict(result)

        doc_ids, encoded, held, partition = [], [], 0, 0
        for batch in rows:
            partition = batch.column(2)[0].as_py() if batch.num_rows else 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.each(batch.column(1), end_id)):
                doc_ids.append(doc_id)
                encoded.append(ids)
                held += len(encoded[-1])
                if held >= SECTION_IDS:
                    yield flush(doc_ids, encoded, partition)
                    doc_ids, encoded, held = [], [], 0
        if doc_ids:
            yield flush(doc_ids, encoded, partition)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.spark_partition_id().cast("long").alias("p"))
    return rows.mapInArrow(pack, SCHEMA)
