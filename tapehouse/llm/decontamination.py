"""Benchmark decontamination by spaced seeds (Ma, Tromp and Li 2002), using only DataFrame functions.

A mask such as ``11001011`` hashes the words at its 1 positions and ignores the others, so a seed
can match despite word substitutions. Benchmark and corpus seeds are joined, and each candidate
match is verified by comparing the surrounding words.
"""

from dataclasses import dataclass
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.selection import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    sparse_join,
    exclude_documents,
)
from tapehouse.operators.joins import skew_aware_join
from tapehouse.workspace import materialize_as_parquet

# Row limit for broadcasting the seed index. A seed and its context take about 250 bytes.
BROADCAST_SEEDS = 100_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration for overlap detection.

    An overlap is ``window`` aligned word positions of which at most ``substitutions`` differ.
    The ``masks`` must be lossless: for any placement of substitutions, some mask must still match.
    A benchmark item too short for such an overlap matches if it appears in full and has at least
    ``shortest_item`` words; shorter matches are not evidence of contamination.
    """

    masks: tuple[str, ...] = ("111111", "11001010011")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 6

    def __post_init__(self):
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        if self.window > 31:
            raise ValueError("A window may have at most 31 words")
        if self.shortest_item < self.least_span:
            raise ValueError("The shortest item must have room for a mask")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def least_span(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> range:
        """Word offsets from a seed's start, covering every window that can contain the seed."""
        return range(self.least_span - self.window, self.window)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _hash_words() -> Column:
    """Hash lowercased alphanumeric tokens, so that matching ignores case and punctuation."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_seeds(texts: DataFrame, id_col: Column, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per text, position and mask, with the ``seed`` and its context (``around``).

    Whole-stage codegen passes the word array without copying and slices it only for matching seeds.
    """
    padding = -seeds.reach.start
    padded = F.concat(
        F.array_repeat(F.lit(None).cast("bigint"), padding), _hash_words()
    )
    # The explode stops Catalyst from re-tokenizing the text at every reference to the words.
    tokenized = texts.select(id_col, F.explode(F.array(padded)).alias("words"))
    word_count = F.size("words") - padding
    starts = F.sequence(F.lit(0), F.greatest(word_count - seeds.least_span, F.lit(0)))

    def hash_seed(mask_index: int, mask: str) -> Column:
        indices = (
            F.col("position") + (padding + offset) for offset in _mask_offsets(mask)
        )
        return F.xxhash64(
            F.lit(mask_index), *(F.get("words", index) for index in indices)
        )

    hashes = F.stack(
        F.lit(len(seeds.masks)), *starmap(hash_seed, enumerate(seeds.masks))
    )
    context = F.slice("words", F.col("position") + 1, len(seeds.reach))
    return (
        tokenized.withColumn("position", F.explode(starts))
        .withColumns({"seed": hashes, "around": context, "length": word_count})
        .drop("words")
    )


def _index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    items = _explode_seeds(
        benchmark.select("item_id", "text").distinct(), F.col("item_id"), seeds
    )
    return items.filter(F.col("length") >= seeds.shortest_item).select(
        "seed",
        "item_id",
        F.col("around").alias("item_around"),
        F.least("length", F.lit(seeds.window - seeds.substitutions)).alias("needed"),
    )


def _max_matching_words(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching words in any window around a seed match."""
    matches = F.zip_with(
        "around", "item_around", lambda word, item_word: word == item_word
    )
    empty_bitmask = F.lit(0).cast("bigint")

    def max_window_count(bitmask: Column) -> Column:
        shifts = range(len(seeds.reach) - seeds.window + 1)
        windows = (
            F.shiftright(bitmask, n).bitwiseAND((1 << seeds.window) - 1) for n in shifts
        )
        return F.array_max(F.array(*map(F.bit_count, windows)))

    return F.aggregate(
        matches,
        empty_bitmask,
        lambda acc, x: 2 * acc + F.when(x, 1).otherwise(0),
        max_window_count,
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    index = materialize_as_parquet(_index(benchmark, seeds))
    document_seeds = _explode_seeds(documents, document_key(), seeds)
    candidates = sparse_join(
        document_seeds, index, "seed", broadcast_rows=BROADCAST_SEEDS
    )
    # A filter would be pushed into the join condition and disable whole-stage codegen for the join.
    verified_position = F.when(
        _max_matching_words(seeds) >= F.col("needed"), F.col("position")
    )
    return (
        candidates.withColumn("verified", verified_position)
        .groupBy(DOCUMENT_KEY_COLUMN, "item_id")
        .agg(
            F.min("verified").alias("first_seed"),
            F.max("verified").alias("last_seed"),
            F.count("verified").alias("n_seeds"),
        )
        .filter(F.col("n_seeds") > 0)
    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of ``(doc_id, text)`` and ``(item_id, text)`` rows.

    ``n_seeds`` counts the verified seeds; ``first_seed`` and ``last_seed`` are the word offsets in
    the document where the first and last of them start. Null and empty texts never match, null ids
    are treated like any other id, and other columns are ignored.
    """
    overlaps = _compute_overlaps(documents, benchmark, seeds)
    return overlaps.select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id", "item_id", "first_seed", "last_seed", "n_seeds"
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and sorted ``item_ids`` per row, including duplicates.

    Each row is evaluated on its own text, as in `find_overlaps`. An empty benchmark flags nothing.
    """
    matches = _compute_overlaps(documents, benchmark, seeds).groupBy(
        DOCUMENT_KEY_COLUMN
    )
    matches = matches.agg(
        F.sort_array(F.collect_list(F.struct("item_id")))["item_id"].alias("item_ids")
    )
    return skew_aware_join(
        documents.select(document_key()), matches, [DOCUMENT_KEY_COLUMN], "left"
    ).select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated`, preserving all columns."""
    return exclude_documents(documents, _compute_overlaps(documents, benchmark, seeds))
