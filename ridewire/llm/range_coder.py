"""Coding of token ids: three predictions are mixed and drive a range coder.

The id that last followed the same two ids, the id that last followed the same one, and the
frequencies of the block's ids each give every id a probability. The coder uses their weighted
sum. A block begins with its frequencies and with the weights, which are how often contexts
seen as often as this one were right in the block.

Blocks are independent, so many of them are coded side by side, one id of each at a time.
While coding, an id is known by its place among the sorted ids of its block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

MAX_BLOCK = 16_384
# Each order has 2**BITS slots for its contexts. A context's slot is the upper bits of a sum of its places times odd
# factors, by which places far apart are as good as neighbours. The factor of the place before the last stands by order.
BITS, LAST, BEFORE = 12, 40_503, {1: 0, 2: 24_571}
# Shares are parts of TOTAL. All numbers of the coder are whole and below 2**53, so floats hold them exactly.
TOTAL, WORD = 2.0**20, 2.0**24
# Steps whose shares are worked out together.
CHUNK = 64


class Contexts:
    """The place that last followed each context, for every order and lane: four times the place, plus how often it came, 0 to 3."""

    def __init__(self, orders: tuple[int, ...], lanes: int):
        self.slots = np.zeros(len(orders) * lanes << BITS, np.uint16)
        self.begins = np.arange(len(orders) * lanes).reshape(len(orders), lanes) << BITS
        self.factors = np.array([BEFORE[order] for order in orders], np.uint16).reshape(-1, 1)
        self.last = self.before = np.zeros(lanes, np.uint16)

    def keep(self, n: int) -> None:
        """Go on with the first ``n`` lanes."""
        self.begins, self.last, self.before = self.begins[:, :n], self.last[:n], self.before[:n]

    def look_up(self) -> np.ndarray:
        self.at = (self.before * self.factors + self.last * np.uint16(LAST) >> 16 - BITS) + self.begins
        self.found = self.slots.take(self.at)
        return self.found

    def learn(self, places: np.ndarray) -> None:
        """Take in the places of the ids that came."""
        new = places << 2
        seen = self.found ^ new  # above 3 if another place was expected
        seen *= seen < 4
        seen += 1
        self.slots[self.at] = np.minimum(seen, 3, out=seen) + new
        self.before, self.last = self.last, places


def _classes(found: np.ndarray) -> np.ndarray:
    """One number for how often each of the contexts found its id."""
    if not len(found):
        return np.zeros(found.shape[1:], np.uint16)
    seen = found & 3
    number = seen[0]
    for one in seen[1:]:
        number = (number << 2) + one
    return number


def _spans(lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Ranges of steps in which the same first lanes have ids, and how many lanes; ``lengths`` descend."""
    ends = np.unique(lengths)
    for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield begin, end, int(np.searchsorted(-lengths, -end, "right"))


def _masses(weights: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By context and by lane and class: what a context's id gets, and what each place of the block gets."""
    room = np.repeat(TOTAL - lengths, weights.shape[2])
    masses = np.floor(weights.reshape(len(weights), room.size) * room / 256)
    units = (TOTAL - masses.sum(0)) // np.repeat(lengths, weights.shape[2])
    return masses.astype(np.float32), units.astype(np.float32)


def _shares(
    places: np.ndarray, counts: np.ndarray, guesses: np.ndarray, masses: np.ndarray, unit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Begin and size of the ids' shares: the sums of what each prediction gives to smaller ids, and to the ids."""
    begin, size = unit * places, unit * counts
    for smaller, same in zip(masses * (guesses < places), masses * (guesses == places)):
        begin += smaller
        size += same
    return begin, size


def _place(values: np.ndarray, guesses: np.ndarray, masses: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """The places in whose shares the values lie: what contexts give stands before the place's own share, and is taken out."""
    begins = unit * guesses
    for k in reversed(range(len(guesses))):
        for j in range(k):
            begins[k] += masses[j] * (guesses[j] < guesses[k])
        inside = values - begins[k]
        np.maximum(inside, 0.0, out=inside)
        np.minimum(inside, masses[k], out=inside)
        values = values - inside
    return (values / unit).astype(np.int64)


def _pack(ids: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> bytes:
    numbers = np.concatenate([np.diff(ids, prepend=0), counts]).astype("<u4").view(np.uint8).reshape(-1, 4)
    packed = zlib.compress(weights.astype(np.uint8).tobytes() + numbers.T.tobytes(), 1)
    return len(packed).to_bytes(4, "little") + packed


def _unpack(code: bytes, n: int, vocabulary: int, weights: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, their counts, the weights and the coder's words."""
    end = 4 + int.from_bytes(code[:4], "little")
    try:
        head = np.frombuffer(zlib.decompress(code[4:end]), np.uint8)
    except zlib.error as error:
        raise ValueError("a block of token ids is damaged") from error
    numbers = np.ascontiguousarray(head[weights:].reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
    steps, counts = numbers.reshape(2, -1)
    words = np.frombuffer(code[end:], np.uint8)
    ids = np.cumsum(steps)
    if counts.sum() != n or ids[-1] >= vocabulary or len(words) % 3:
        raise ValueError("a block of token ids is damaged")
    return ids, counts, head[:weights], words.reshape(-1, 3) @ np.array([1.0, 2.0**8, 2.0**16])


def encode_blocks(blocks: list[np.ndarray], vocabulary: int, orders: tuple[int, ...] = (1, 2)) -> list[bytes]:
    """The code of each block; every block has at least one and at most ``MAX_BLOCK`` ids below ``vocabulary``.

    ``orders`` names the contexts to mix with the frequencies, by how many ids they look back.
    """
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([len(blocks[i]) for i in order])
    if lengths[0] > MAX_BLOCK:
        raise ValueError("a block has too many ids")
    lanes, classes = len(blocks), 4 ** len(orders)
    places, counts = (np.zeros((lanes, lengths[0]), np.uint16) for _ in range(2))
    place_of, count_of, distinct = np.zeros(vocabulary, np.uint16), np.zeros(vocabulary, np.uint16), []
    for lane, i in enumerate(order):
        ids = np.sort(blocks[i])
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        own, count = ids[first], np.diff(first, append=len(ids))
        place_of[own], count_of[own] = first, count
        places[lane, : len(ids)], counts[lane, : len(ids)] = place_of[blocks[i]], count_of[blocks[i]]
        distinct.append((own, count))
    places, counts = np.ascontiguousarray(places.T), np.ascontiguousarray(counts.T)

    contexts, found = Contexts(orders, lanes), np.zeros((len(orders), lengths[0], lanes), np.uint16)
    for begin, end, n in _spans(lengths):
        contexts.keep(n)
        for step in range(begin, end):
            found[:, step, :n] = contexts.look_up()
            contexts.learn(places[step, :n])
    # Of the contexts that were right, the longest takes the credit.
    tally = np.zeros((len(orders) + 1, lanes * classes))
    of_lane = np.arange(lanes) * classes
    for begin, end, n in _spans(lengths):
        for a in range(begin, end, CHUNK):
            chunk = slice(a, min(a + CHUNK, end))
            part = found[:, chunk, :n]
            right = np.zeros(part.shape[1:], np.int64)
            for k in range(len(orders)):
                right = np.where(part[k] >> 2 == places[chunk, :n], k + 1, right)
            key = (right * lanes * classes + _classes(part) + of_lane[:n]).ravel()
            tally += np.bincount(key, minlength=tally.size).reshape(tally.shape)
    weights = np.floor(255 * tally[1:] / np.maximum(tally.sum(0), 1)).reshape(len(orders), lanes, classes)
    masses, units = _masses(weights, lengths)

    low, size, ends = np.zeros(lanes), np.full(lanes, WORD * WORD), np.zeros(lanes)
    words = np.zeros((lanes, lengths[0] + 2), np.uint32)
    flat, free, used = words.reshape(-1), np.arange(lanes) * words.shape[1], np.zeros(lanes, np.int64)
    for begin, end, n in _spans(lengths):
        low, size, free = low[:n], size[:n], free[:n]
        for a in range(begin, end, CHUNK):
            chunk = slice(a, min(a + CHUNK, end))
            guesses = found[:, chunk, :n]
            key = _classes(guesses) + of_lane[:n]
            came, often, expected = (x.astype(np.float32) for x in (places[chunk, :n], counts[chunk, :n], guesses >> 2))
            for start, width in zip(*_shares(came, often, expected, masses.take(key, 1), units.take(key))):
                unit = np.floor(size * (1 / TOTAL))
                low, size = low + start * unit, width * unit
                settled = size < WORD
                word = np.floor(low * (1 / WORD)) * settled
                flat[free] = word
                free = free + settled
                scale = settled * (WORD - 1) + 1
                low, size = (low - word * WORD) * scale, size * scale
        ends[:n], used[:n] = low, free
    flat[used], flat[used + 1] = ends // WORD, ends % WORD
    used += 2 - np.arange(lanes) * words.shape[1]
    while (carry := words >> 24).any():
        words &= 2**24 - 1
        words[:, :-1] += carry[:, 1:]
    codes = [b""] * lanes
    for lane, i in enumerate(order):
        code = words[lane, : used[lane]].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        codes[i] = _pack(*distinct[lane], weights[:, lane]) + code.tobytes()
    return codes


@np.errstate(all="ignore")  # a damaged code can point outside the interval
def decode_blocks(codes: list[bytes], counts: list[int], vocabulary: int, orders: tuple[int, ...] = (1, 2)) -> list[np.ndarray]:
    """The ids of each block, given its code and how many ids it has."""
    order = sorted(range(len(codes)), key=lambda i: -counts[i])
    lengths = np.array([counts[i] for i in order])
    lanes, classes = len(codes), 4 ** len(orders)
    weights = np.zeros((len(orders), lanes, classes))
    # For each place of a sorted block: the first place of its id, and how often the id occurs.
    known, ids_at = np.zeros((lanes, lengths[0]), np.int32), []
    words = np.zeros((lanes, max(map(len, codes)) // 3 + 2), np.float32)
    for lane, i in enumerate(order):
        ids, count, head, code = _unpack(codes[i], lengths[lane], vocabulary, len(orders) * classes)
        weights[:, lane], words[lane, : len(code)] = head.reshape(len(orders), classes), code
        first = np.cumsum(count) - count
        known[lane, : lengths[lane]] = np.repeat(first * 2**16 + count, count)
        ids_at.append(np.repeat(ids, count))
    masses, units = _masses(weights, lengths)

    contexts, places = Contexts(orders, lanes), np.zeros((lengths[0], lanes), np.uint16)
    flat, used = words.reshape(-1), np.arange(lanes) * words.shape[1] + 2
    value, size = words[:, 0].astype(float) * WORD + words[:, 1], np.full(lanes, WORD * WORD)
    of_lane, of_place = np.arange(lanes) * classes, np.arange(lanes) * lengths[0]
    for begin, end, n in _spans(lengths):
        contexts.keep(n)
        value, size, used, of_lane, of_place = value[:n], size[:n], used[:n], of_lane[:n], of_place[:n]
        for step in range(begin, end):
            found = contexts.look_up()
            key = _classes(found) + of_lane
            guesses, mass, each = (found >> 2).astype(np.float32), masses.take(key, 1), units.take(key)
            unit = np.floor(size * (1 / TOTAL))
            place = _place((value / unit).astype(np.int32).astype(np.float32), guesses, mass, each)
            both = known.take(of_place + place, mode="clip")
            came = (both >> 16).astype(np.uint16)
            start, width = _shares(came.astype(np.float32), (both & 0xFFFF).astype(np.float32), guesses, mass, each)
            value, size = value - start * unit, width * unit
            settled = size < WORD
            scale = settled * (WORD - 1) + 1
            value, size = value * scale + flat.take(used, mode="clip") * settled, size * scale
            used = used + settled
            contexts.learn(came)
            places[step, :n] = came
    places = np.ascontiguousarray(places.T)
    blocks: list[np.ndarray] = [places[0]] * lanes
    for lane, i in enumerate(order):
        blocks[i] = ids_at[lane].take(places[lane, : lengths[lane]], mode="clip")
    return blocks
