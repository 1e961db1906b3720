"""Word shingle sets, and groups of similar sets stored as bitmaps over their union."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over sets of shingles of length ``words``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and a threshold of 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        A non-blank text shorter than the shingle length produces one shingle. Words are split on
        ASCII whitespace, and only A to Z are lower-cased.
        """
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.words, len(words))
        shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> np.uint64(32)
        return _sorted_unique(shingle_hashes)

    def reached(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold; accepts scalars, arrays or columns."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def reachable(self, overlap, size):
        """Check whether the Jaccard upper bound, ``overlap / size``, meets the threshold."""
        return overlap * 100 >= size * self.percent

    def links(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, other, assume_unique=True))
        return self.reached(overlap, len(shingles), len(other))


class ShingleGroup(NamedTuple):
    """Shingle sets stored as their sorted ``union``, with a bitmap per distinct set in ``bits``."""

    union: bytes
    bits: bytes

    @classmethod
    def of(cls, shingle_sets: Sequence[np.ndarray]) -> "ShingleGroup":
        shingle_sets = list(
            {shingles.tobytes(): shingles for shingles in shingle_sets}.values()
        )
        union = _sorted_unique(np.concatenate(shingle_sets))
        bitmaps = np.zeros((len(shingle_sets), len(union)), bool)
        for bitmap, shingle_set in zip(bitmaps, shingle_sets):
            bitmap[np.searchsorted(union, shingle_set)] = True
        return cls(union.tobytes(), np.packbits(bitmaps, axis=1).tobytes())

    def tokens(self) -> np.ndarray:
        return np.frombuffer(self.union, np.uint64)

    def rows(self) -> np.ndarray:
        width = len(self.tokens())
        packed = np.frombuffer(self.bits, np.uint8).reshape(-1, (width + 7) // 8)
        return np.unpackbits(packed, axis=1, count=width)

    def links(self, other: "ShingleGroup", similarity: Similarity) -> Iterator[tuple]:
        """Yield ``(index, other_index, jaccard)`` for each cross-group pair meeting the threshold.

        A query's overlap with the union is an upper bound on its overlap with any member, so
        ``other`` is unpacked and compared only for queries whose bound meets the threshold.
        """
        _, query_columns, other_columns = np.intersect1d(
            self.tokens(), other.tokens(), assume_unique=True, return_indices=True
        )
        query_bitmaps = self.rows()
        sizes = query_bitmaps.sum(axis=1)
        shared_bits = query_bitmaps[:, query_columns]
        candidates = np.flatnonzero(
            similarity.reachable(shared_bits.sum(axis=1), sizes)
        )
        if not len(candidates):
            return
        other_bitmaps = other.rows()
        sizes = sizes[candidates, None]
        other_sizes = other_bitmaps.sum(axis=1)
        overlaps = shared_bits[candidates].astype(float) @ other_bitmaps[
            :, other_columns
        ].T.astype(float)
        matches = np.nonzero(similarity.reached(overlaps, sizes, other_sizes))
        jaccard = overlaps / (sizes + other_sizes - overlaps)
        yield from zip(candidates[matches[0]], matches[1], jaccard[matches])
