"""Build the sparse group-by-shingle matrix, dropping columns that occur in only one group.

Most shingles in a corpus occur in a single group. To find the shared ones cheaply, cells are
shuffled as packed arrays into buckets of bounded size. A column is identified by its bucket and a
32-bit key. A hash collision merges two columns, which can only raise an overlap bound.

A column's ``rank`` sorts rare shingles before common ones. Any ordering that is consistent across
groups produces the same links, but this one generates the fewest candidates.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.tasks import broadcast_model, map_rows

CELLS_PER_BUCKET = 1_000_000
# Maximum number of targets per shuffle, which keeps the packed arrays long. Larger bucket counts
# require multiple shuffle passes.
FAN_OUT = 8_192
# A shingle is *common* if it occurs in roughly this many groups or more. To avoid bucket skew,
# its cells are spread across all buckets, and it ranks last.
COMMON_HOLDERS = 100_000

_CELLS_PER_CHUNK = 500_000
_CELLS_PER_ROW = 10_000
_MAX_TASKS = 100_000
_SAMPLED_DOCUMENT_FREQUENCY = 32
_MAX_COMMON_SHINGLES = 2_000_000
_TIER_SHIFT, _LAST_TIER = 58, 31
_MAX_BUCKETS = 1 << (_TIER_SHIFT - 32)
_PACKED_CELLS_SCHEMA = """
    target int, is_common boolean, columns binary, base bigint, width int, offsets binary
"""

Cells = tuple[np.ndarray, np.ndarray]


def find_shared_columns(
    groups: DataFrame, shingles: Callable[[bytes], np.ndarray], cell_count: int
) -> DataFrame:
    """Return, for each ``group``, the sorted ``ranks`` of the shingles it shares with other groups.

    Each input group has either a packed shingle ``union`` or the ``text`` of its only member.
    """
    buckets, span = min(cell_count // CELLS_PER_BUCKET + 1, _MAX_BUCKETS), 1
    while span * FAN_OUT < buckets:
        span *= FAN_OUT

    def repartition_by_target(cells: DataFrame) -> DataFrame:
        num_partitions = min(-(-buckets // span), _MAX_TASKS)
        return cells.repartitionById(num_partitions, "target").sortWithinPartitions(
            "target", "is_common"
        )

    groups = groups.select("group", "union", "text")
    common = broadcast_model(
        groups.sparkSession, _estimate_common_shingles(groups, shingles)
    )
    scatter = partial(_scatter_cells, shingles, common, buckets, span)
    cells = repartition_by_target(map_rows(groups, scatter, _PACKED_CELLS_SCHEMA))
    while span > 1:
        span //= FAN_OUT
        cells = repartition_by_target(
            map_rows(cells, partial(_repack_cells, buckets, span), _PACKED_CELLS_SCHEMA)
        )
    ranked = map_rows(
        cells, _rank_columns, "group array<bigint>, rank array<bigint>", 16
    )
    shared_cells = ranked.select(F.inline(F.arrays_zip("group", "rank")))
    return shared_cells.groupBy("group").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )


def _iter_union_cells(shingles: Callable, rows: Iterable[tuple]) -> Iterator[Cells]:
    for group, union, text in rows:
        tokens = np.frombuffer(union or shingles(text), np.int64)
        yield tokens, np.full(len(tokens), group)


def _estimate_common_shingles(groups: DataFrame, shingles: Callable) -> np.ndarray:
    """Estimate a bounded list of common shingles from a sample. Affects load balancing only.

    Computing the list up front keeps partitioning deterministic when a failed task is retried.
    """
    sample = groups.filter(
        F.pmod(F.xxhash64("group"), COMMON_HOLDERS) < _SAMPLED_DOCUMENT_FREQUENCY
    )
    cells = map_rows(
        sample,
        partial(_iter_union_cells, shingles),
        "tokens array<bigint>, groups array<bigint>",
    )
    counts = cells.select(F.explode("tokens").alias("token")).groupBy("token").count()
    common = counts.filter(F.col("count") >= _SAMPLED_DOCUMENT_FREQUENCY).orderBy(
        F.desc("count"), "token"
    )
    return np.sort(common.limit(_MAX_COMMON_SHINGLES).toArrow()["token"].to_numpy())


def _find_run_boundaries(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, int), np.zeros(0, int)
    boundaries = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.insert(boundaries, 0, 0), np.append(boundaries, len(sorted_values))


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _iter_chunks(batches: Iterable[Cells]) -> Iterator[Cells]:
    buffer, cell_count = [], 0
    for batch in batches:
        buffer.append(batch)
        cell_count += len(batch[0])
        if cell_count >= _CELLS_PER_CHUNK:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, cell_count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_cells(
    buckets: int, span: int, is_common: bool, columns: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple]:
    """Pack cells into one row per shuffle target, where each target covers ``span`` buckets.

    A column needs only 32 bits once it reaches its own bucket. Group IDs are encoded as offsets
    from a base, which are compact when neighbouring documents have similar IDs.
    """
    if not len(group_ids):
        return
    base = group_ids.min()
    offsets = (group_ids - base).view(np.uint64)
    offsets = offsets.astype(np.min_scalar_type(offsets.max()))
    targets = (group_ids % buckets if is_common else columns >> 32) // span
    if span == 1 and not is_common:
        columns = columns.astype(np.uint32)
    order = np.argsort(
        targets.astype(np.min_scalar_type(buckets // span)), kind="stable"
    )
    targets = targets[order]
    columns = columns[order]
    offsets = offsets[order]
    for start, end in zip(*_find_run_boundaries(targets)):
        packed_groups = base, offsets.itemsize, offsets[start:end].tobytes()
        yield targets[start], is_common, columns[start:end].tobytes(), *packed_groups


def _unpack_cells(rows: Iterable[tuple], column_dtype: type) -> Iterator[Cells]:
    for _, _, columns, base, width, offsets in rows:
        group_ids = np.frombuffer(offsets, f"u{width}").astype(np.int64) + base
        yield np.frombuffer(columns, column_dtype), group_ids


def _scatter_cells(
    shingles: Callable,
    common: Broadcast,
    buckets: int,
    span: int,
    rows: Iterable[tuple],
) -> Iterator[tuple]:
    for tokens, group_ids in _iter_chunks(_iter_union_cells(shingles, rows)):
        columns = (tokens >> 32) % buckets << 32 | tokens.astype(np.uint32)
        is_common = _isin_sorted(tokens, common.value)
        yield from _pack_cells(
            buckets, span, False, columns[~is_common], group_ids[~is_common]
        )
        yield from _pack_cells(
            buckets, span, True, columns[is_common], group_ids[is_common]
        )


def _repack_cells(buckets: int, span: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    for (_, is_common), target_rows in groupby(rows, itemgetter(0, 1)):
        for cells in _iter_chunks(_unpack_cells(target_rows, np.int64)):
            yield from _pack_cells(buckets, span, is_common, *cells)


def _rank_columns(rows: Iterable[tuple]) -> Iterator[Cells]:
    for (bucket, is_common), bucket_rows in groupby(rows, itemgetter(0, 1)):
        if is_common:
            for columns, group_ids in _unpack_cells(bucket_rows, np.int64):
                yield from _split_into_rows(
                    group_ids, columns | _LAST_TIER << _TIER_SHIFT
                )
        else:
            keys, group_ids = map(
                np.concatenate, zip(*_unpack_cells(bucket_rows, np.uint32))
            )
            indices, ranks = _find_shared_cells(keys)
            yield from _split_into_rows(group_ids[indices], ranks | bucket << 32)


def _split_into_rows(group_ids: np.ndarray, ranks: np.ndarray) -> Iterator[Cells]:
    for start in range(0, len(ranks), _CELLS_PER_ROW):
        yield group_ids[start : start + _CELLS_PER_ROW], ranks[
            start : start + _CELLS_PER_ROW
        ]


def _find_shared_cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of duplicate keys, with the frequency tier in the high bits."""
    indexed_keys = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    indexed_keys.sort()
    keys = (indexed_keys >> np.uint64(32)).astype(np.uint32)
    equals_next = keys[1:] == keys[:-1]
    is_shared = np.append(equals_next, False) | np.insert(equals_next, 0, False)
    starts, ends = _find_run_boundaries(keys[is_shared])
    tiers = np.minimum(np.log2(ends - starts).astype(np.int64), _LAST_TIER)
    ranks = np.repeat(tiers, ends - starts) << _TIER_SHIFT | keys[is_shared]
    return indexed_keys[is_shared].astype(np.uint32), ranks
