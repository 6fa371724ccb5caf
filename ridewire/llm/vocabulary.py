"""Encode whole texts with a public tokenizer, paying for each distinct word once.

A byte-level BPE tokenizer never joins what stands before a space to the space, so a text
is cut before its spaces and the parts are encoded one by one, each distinct part once. The
ids are the same as those of the whole text. The exception are runs of three or more white
space characters with a space inside, which the tokenizer takes together; texts with such
runs are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
JOINED_SPACES = f"{WHITE} {WHITE}|{WHITE} \\z"
# Texts are encoded in groups of about this many bytes, which bounds the memory of a task.
GROUP_BYTES = 1_000_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


Encoded = tuple[np.ndarray, np.ndarray]


def joined(encoded: list[list[int]]) -> Encoded:
    """The number of ids of each part, and all ids one after another."""
    lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
    return lengths, np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))


class PartCache(dict):
    """Maps each distinct part to a number, and numbers to token ids.

    ``encode`` turns a list of parts into their lengths and ids, as ``joined`` gives them. Once
    the cache holds about ``max_chars`` characters, only the parts asked for most often stay,
    so its memory doesn't grow with the input.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], max_chars: int = 20_000_000):
        super().__init__()
        self._encode, self._max_chars = encode, max_chars
        self._new: list[str] = []
        self._chars = 0
        self._lengths, self._ids, self._uses = (np.zeros(0, np.int32) for _ in range(3))
        self._starts = np.zeros(0, np.int64)

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self._new.append(part)
        self._chars += len(part) + 50
        return number

    def _hold(self, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._lengths, self._ids = lengths, ids
        self._starts = np.cumsum(lengths, dtype=np.int64) - lengths

    def numbers(self, parts: list[str]) -> np.ndarray:
        """The number of each part. Numbers hold until ``trim`` is called."""
        numbers = np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))
        if self._new:
            # In slices, as what an encoder returns takes much more memory than the ids.
            encoded = [self._encode(self._new[i : i + 2000]) for i in range(0, len(self._new), 2000)]
            lengths, ids = zip((self._lengths, self._ids), *encoded)
            self._hold(np.concatenate(lengths), np.concatenate(ids))
            self._uses = np.append(self._uses, np.zeros(len(self._new), np.int32))
            self._new = []
        self._uses[numbers] += 1
        return numbers

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of numbered parts, one after another, and how many each part has."""
        lengths = self._lengths[numbers]
        shift = self._starts[numbers] - (np.cumsum(lengths, dtype=np.int64) - lengths)
        return self._ids[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))], lengths

    def trim(self) -> None:
        """Drop at least half of a full cache, the parts that were used least."""
        if self._chars <= self._max_chars:
            return
        parts = list(self)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 50
        order = np.argsort(-self._uses, kind="stable")
        kept = order[(np.cumsum(sizes[order]) <= self._max_chars // 2) & (self._uses[order] > 1)]
        ids, lengths = self.ids(kept)
        self.clear()
        self.update((parts[old], new) for new, old in enumerate(kept.tolist()))
        self._chars, self._uses = int(sizes[kept].sum()), self._uses[kept] // 2
        self._hold(lengths, ids)


def groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in groups of whole texts; only a text larger than a group exceeds its bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        held = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, held + GROUP_BYTES, "right")))
        yield texts[start:stop]
        start = stop


class TextEncoder:
    """Token ids of whole texts by a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        # In a byte-level vocabulary each character of an entry stands for a byte.
        self._bytes = np.zeros(self.size, np.int64)
        for entry, number in self._tokenizer.get_vocab().items():
            self._bytes[number] = len(entry)
        self._cache = PartCache(self._encode_parts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> Encoded:
        """Parts that begin with their only space are encoded as one text, which is cheaper, and told apart by their bytes."""
        lengths, ids = [], []
        for spaced, run in groupby(parts, lambda part: part[:1] == " " and not part[-1].isspace()):
            if spaced:
                text = "".join(run)
                found = np.array(self._encode([text])[0], np.int32)
                begins = np.cumsum(self._bytes[found]) - self._bytes[found]
                starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
                lengths.append(np.diff(np.append(np.searchsorted(begins, starts), len(found))).astype(np.int32))
            else:
                own, found = joined(self._encode(list(run)))
                lengths.append(own)
            ids.append(found)
        return np.concatenate(lengths), np.concatenate(ids)

    def each(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, then ``end_id``; only ``end_id`` for a null or empty text."""
        end = np.array([end_id], np.int32)
        for group in groups(texts.cast(pa.string())):
            group = pc.fill_null(group, "")
            whole = pc.match_substring_regex(group, JOINED_SPACES).to_numpy(zero_copy_only=False)
            cut = self._cut(group.filter(pa.array(~whole)))
            for text, is_whole in zip(group, whole.tolist()):
                ids = np.array(self._encode([text.as_py()])[0], np.int32) if is_whole else next(cut)
                yield np.concatenate([ids, end])

    def _cut(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of texts that may be cut before every space."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        # No word holds a space, so all of them pass to Python as one string, which is much cheaper than one by one.
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py()
        spaced = list(map(" ".__add__, distinct.split(" ")))[: len(coded.dictionary)]
        numbers = self._cache.numbers(spaced)[coded.indices.to_numpy()]
        starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        numbers[starts] = self._cache.numbers(words.flatten().take(pa.array(starts)).to_pylist())
        ids, lengths = self._cache.ids(numbers)
        self._cache.trim()
        ends = np.cumsum(np.add.reduceat(lengths, starts, dtype=np.int64)) if len(starts) else starts
        begin = 0
        for stop in ends.tolist():
            yield ids[begin:stop]
            begin = stop


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; its cache lives as long as the worker."""
    return TextEncoder(path)
