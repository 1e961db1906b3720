"""Salted many-to-many joins, split into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_SIZE = 256


def tile_count(group_size: Column, side: int = TILE_SIZE) -> Column:
    """Return the number of buckets of about ``side`` rows that a group is split into."""
    return F.ceil(group_size / side).cast("int")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_size_col: str,
    side: int = TILE_SIZE,
    keep_apart: bool = False,
) -> DataFrame:
    """Inner-join on ``keys``, salting large groups to distribute them across tasks.

    Adaptive query execution detects skew by input bytes and misses small groups with huge outputs.
    Both inputs must carry their group's size in ``group_size_col``. A large group is split into
    a grid of tiles with about ``side`` rows from each input, and each pair of rows is joined in
    exactly one tile. A small group fits in a single tile and needs no replication.

    ``keep_apart`` stops Spark from coalescing the tiles' partitions because their input is small.
    """
    num_buckets = tile_count(F.col(group_size_col), side)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.withColumn(salt_col, F.pmod(F.hash(*df.columns), num_buckets))
        return salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )

    tile_cols = ["_tile_row", "_tile_column"]
    join_keys = [*keys, group_size_col, *tile_cols]
    left, right = salt_and_replicate(left, *tile_cols), salt_and_replicate(
        right, *reversed(tile_cols)
    )
    if keep_apart:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            df.repartition(num_partitions, *join_keys) for df in (left, right)
        )
    return left.join(right, join_keys).drop(*tile_cols)
