"""Utilities for joining sparse results to a large corpus without shuffling unmatched documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.workspace import materialize_as_parquet

BROADCAST_ROWS = 500_000
DOCUMENT_KEY_COLUMN = "_document"

_MAX_FILTER_BLOCKS = 1 << 22


def document_key() -> Column:
    """Build a join key from the document ID and text hash, since IDs may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        DOCUMENT_KEY_COLUMN
    )


class BlockedBloomFilter:
    """A blocked Bloom filter stored as a table of at most 2^22 longs, small enough to broadcast."""

    def __init__(self, members_df: DataFrame, key: str):
        self._key = key
        self._block_count = min(members_df.count() + 1, _MAX_FILTER_BLOCKS)
        grouped = members_df.groupBy(self._block().alias("_block"))
        self._blocks = materialize_as_parquet(
            grouped.agg(F.bit_or(self._bits()).alias("_bits"))
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._block_count))

    def _bits(self) -> Column:
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.hash(self._key, F.lit(salt))
            )
            for salt in (1, 2)
        )
        return first_bit.bitwiseOR(second_bit)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        blocks_df = self._blocks
        has_bits = blocks_df["_bits"].bitwiseAND(self._bits()) == self._bits()
        return df.join(
            F.broadcast(blocks_df),
            (blocks_df["_block"] == self._block()) & has_bits,
            how,
        )

    def possible_members(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def certain_strangers(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner, left or anti join a wide ``df`` to a materialized ``lookup_df`` matching few rows.

    The lookup table is broadcast if it has at most ``broadcast_rows`` rows; pass 0 if its row size
    is unbounded. Above that limit, only rows that pass a Bloom filter on the join key are shuffled.
    """
    broadcast_threshold = BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    if lookup_df.count() <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), key, how)
    bloom_filter = BlockedBloomFilter(lookup_df, key)
    joined_df = bloom_filter.possible_members(df).join(lookup_df, key, how)
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        bloom_filter.certain_strangers(df), allowMissingColumns=True
    )


def key_documents(documents: DataFrame) -> DataFrame:
    """Return each document's key, with its columns nested in ``row`` to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is not in ``rejected_df``, keeping all columns."""
    keys_df = materialize_as_parquet(rejected_df.select(DOCUMENT_KEY_COLUMN).distinct())
    return sparse_join(
        key_documents(documents), keys_df, DOCUMENT_KEY_COLUMN, "left_anti"
    ).select("row.*")
