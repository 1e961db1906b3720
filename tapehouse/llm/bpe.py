"""Byte-level BPE encoding and decoding with a two-tier lookup.

Text is split into pre-tokens. Those already in the vocabulary are looked up with a minimal perfect
hash; the rest are encoded by byte-pair merging, using a heap over a linked list.
"""

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.perfect_hash import MinimalPerfectHash
from tapehouse.llm.tasks import broadcast_model, map_text

# Pre-tokenisation pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# A full cache evicts its newest entries, since frequent pre-tokens tend to appear early.
_MEMO_ENTRIES = 250_000
_MEMO_ENTRIES_KEPT = 200_000
_MAX_CACHED_PIECE_LENGTH = 64
_LOW_BITS_MASK = (1 << 32) - 1


class Vocabulary:
    """BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.splitter = regex.compile(split_pattern)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._hash = MinimalPerfectHash(list(ranks))
        self._id_in_slot = array("i", [0]) * len(ranks)
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self._id_in_slot[self._hash.slot(token)] = rank
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a ``<base64 token> <rank>`` file, defaulting to `RANKS_FILE` in $TOKENIZER_DIR."""
        ranks_df = spark.read.text(
            path or f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}", True
        )
        fields = ranks_df.first().value.split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def piece_ids(self, piece: bytes) -> list[int]:
        """Return the token ids for one pre-token."""
        candidate_id = self._id_in_slot[self._hash.slot(piece)]
        return (
            [candidate_id] if self.tokens[candidate_id] == piece else self._merge(piece)
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Apply all BPE merges in O(n log n), lowest rank first and leftmost first on ties.

        Each token is indexed by its starting byte offset. A heap entry packs the rank into the
        high bits and the offset into the low bits. Stale entries are skipped when popped.
        """
        get_rank, end = self._merges.get, len(piece)
        ids = [self._byte_ids[byte] for byte in piece]
        ranks = enumerate(map(get_rank, zip(ids, ids[1:])))
        heap = [rank << 32 | left for left, rank in ranks if rank is not None]
        heapify(heap)
        # A single sentinel terminates both ends of the linked list.
        ids.append(None)
        next_index = list(range(1, end + 2))
        prev_index = list(range(-1, end))
        while heap:
            entry = heappop(heap)
            merged_id, left = entry >> 32, entry & _LOW_BITS_MASK
            right = next_index[left]
            if get_rank((ids[left], ids[right])) != merged_id:
                continue
            ids[left], ids[right] = merged_id, None
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if (rank := get_rank((ids[before], merged_id))) is not None:
                heappush(heap, rank << 32 | before)
            if (rank := get_rank((merged_id, ids[after]))) is not None:
                heappush(heap, rank << 32 | left)
        return [token_id for token_id in ids if token_id is not None]


class Encoder(dict):
    """Text encoder with a bounded cache of packed token ids, keyed by pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self.vocabulary.piece_ids(piece.encode())).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                while len(self) > _MEMO_ENTRIES_KEPT:
                    self.popitem()
            self[piece] = packed_ids
        return packed_ids

    def encode(self, text: str) -> np.ndarray:
        pieces = self.vocabulary.splitter.findall(text)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, output_col: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids for ``text``, without truncation or special tokens.

    Null or empty text produces no ids. All rows, including duplicates, and all columns are
    preserved, except that an existing ``output_col`` is overwritten. Does not shuffle.
    """
    encoder = broadcast_model(documents.sparkSession, Encoder(vocabulary))
    ids = map_text(
        lambda text: encoder.value.encode(text.decode(errors="replace")), "array<int>"
    )
    return documents.withColumn(output_col, ids)


def decode_tokens(
    token_ids: Column, vocabulary: Vocabulary, special_tokens: tuple[str, ...] = ()
) -> Column:
    """Decode an array of token ids to bytes; ``special_tokens`` are numbered after the vocabulary.

    The result is binary because an array may end partway through a multi-byte character. A null
    array or null element returns null, and an out-of-range id raises an error.
    """
    tokens = pa.array(
        [*vocabulary.tokens, *map(str.encode, special_tokens)], pa.binary()
    )

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        pieces = pa.ListArray.from_arrays(
            offsets, tokens.take(id_lists.flatten()), mask=id_lists.is_null()
        )
        return pc.binary_join(pieces, pa.scalar(b""))

    return decode(token_ids)
