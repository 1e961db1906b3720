"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger 2009)."""

from array import array
from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class MinimalPerfectHash:
    """Maps n distinct byte strings to slots 0 to n - 1 without collisions.

    The first hash selects a bucket. Each bucket stores either the seed of a second hash that maps
    all its keys to free slots or, for a single key, the slot encoded as a negative number. Unknown
    keys also map to a slot, so callers must compare against the key they stored there.
    """

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and none twice")
        self._size = len(keys)
        self._displacements = array("i", [0]) * self._size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh3_64_intdigest(key) % self._size, []).append(key)
        free_slots = set(range(self._size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            is_singleton = len(bucket_keys) == 1
            self._displacements[bucket] = (
                ~free_slots.pop()
                if is_singleton
                else self._place(bucket_keys, free_slots)
            )

    def _place(self, bucket_keys: list[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in bucket_keys}
            if len(slots) == len(bucket_keys) and slots <= free_slots:
                free_slots -= slots
                return seed

    def slot(self, key: bytes) -> int:
        displacement = self._displacements[xxh3_64_intdigest(key) % self._size]
        if displacement < 0:
            return ~displacement
        return xxh3_64_intdigest(key, displacement) % self._size
