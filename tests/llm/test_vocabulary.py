"""The cache of encoded parts."""

from __future__ import annotations

from ridewire.llm.vocabulary import PartCache, joined


def test_full_cache_keeps_frequent_parts_and_gives_the_same_ids():
    encoded = []

    def encode(parts: list[str]):
        encoded.extend(parts)
        return joined([list(part.encode()) for part in parts])

    cache = PartCache(encode, max_chars=1000)
    for i in range(200):
        parts = ["often", f"once {i}", "", "often"]
        ids, lengths = cache.ids(cache.numbers(parts))
        assert bytes(ids.tolist()) == "".join(parts).encode() and lengths.tolist() == [len(p) for p in parts]
        cache.trim()
        assert len(cache) <= 20
    assert encoded.count("often") == 1
