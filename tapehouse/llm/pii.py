"""PII detection by bootstrapping, based on Snowball (Agichtein and Gravano 2000).

Validated emails, IP addresses, card numbers, phone numbers and secrets are the seeds. Every
identifier-like string is an *instance*, linked to the lexical *patterns* in which it occurs.
Confidence propagates from the seeds to their patterns, and from high-confidence patterns to
instances that no rule matches.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tapehouse.llm.pii_seeds import PREFILTER_PATTERN, Span, find_seed_spans
from tapehouse.llm.selection import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    key_documents,
    sparse_join,
)
from tapehouse.llm.tasks import map_text
from tapehouse.operators.joins import skew_aware_join
from tapehouse.workspace import materialize_as_parquet

HARMLESS = "harmless"

_MENTIONS_SCHEMA = """array<struct<
    kind: string, start: int, end: int, instance: bigint, patterns: array<string>
>>"""
# Matches short digit groups with separators, or one word containing a digit. Long digit groups
# match individually, so that adjacent numbers are not merged.
_IDENTIFIER_PATTERN = re.compile(
    r"(?<![\w+-])(?:\+?\(?[0-9]{1,8}(?:[ ().-]{1,2}[0-9]{1,8}(?!\w))++|[\w-]*?[0-9][\w-]*+)"
)
# Dates, year ranges, decimals, versions and grouped amounts are negative examples for a pattern.
_HARMLESS_NUMBER_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d|\d\d?[.-]\d\d?[.-]\d{4}|[12]\d{3}(?:[ -][12]\d{3})+|\d+\.\d+"
    r"|\d{1,3}(?:\.\d{1,3}){2}|\d{1,3}(?:[ .]\d{3})*[ .]?000"
)
_SHORTEST_IDENTIFIER, _LEAST_DIGITS = 7, 5
# Minimum length at which a string's character shape counts as a pattern without any context.
_MIN_DISTINCTIVE_LENGTH = 12
_CONTEXT_CHARACTERS = 40
_MAX_SHAPE_LENGTH = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control confidence propagation.

    A pattern's confidence for a kind is ``positive / (positive + negative + unknown + 1)``, where
    ``positive`` is the summed confidence of its instances of that kind, ``negative`` is that of its
    instances of other kinds, and ``unknown`` is ``unknown_weight`` per unlabelled instance.
    Duplicate instances count once. A pattern that meets both ``least_confidence`` and
    ``least_instances`` is trusted, and propagates its confidence to its unlabelled instances.
    """

    iterations: int = 3
    least_confidence: float = 0.7
    least_instances: int = 3
    unknown_weight: float = 0.02


def _hash_identifier(identifier: str) -> int:
    """Hash an identifier so that its raw value is not stored."""
    return xxh3_64_intdigest(identifier.encode()) >> 1


def _extract_mentions(data: bytes) -> list[tuple]:
    text = data.decode(errors="replace")
    seeds = find_seed_spans(text)
    return [
        (
            kind,
            start,
            end,
            _hash_identifier(text[start:end]),
            _extract_patterns(text, start, end),
        )
        for kind, start, end in (*seeds, *_find_candidates(text, seeds))
    ]


def _find_candidates(
    text: str, seeds: list[Span]
) -> Iterator[tuple[str | None, int, int]]:
    """Yield identifier-like spans from the text outside the seed spans."""
    position = 0
    for start, end in [*sorted(seed[1:] for seed in seeds), (len(text), len(text))]:
        for match in _IDENTIFIER_PATTERN.finditer(text, position, start):
            candidate = match[0]
            if (
                len(candidate) >= _SHORTEST_IDENTIFIER
                and sum(map(str.isdigit, candidate)) >= _LEAST_DIGITS
            ):
                yield (
                    HARMLESS if _HARMLESS_NUMBER_PATTERN.fullmatch(candidate) else None
                ), *match.span()
        position = max(position, end)


def _extract_patterns(text: str, start: int, end: int) -> list[str]:
    identifier = text[start:end]
    placeholder = "<code>" if any(map(str.isalpha, identifier)) else "<number>"
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower().split()[-2:]
    after = text[end : end + _CONTEXT_CHARACTERS].lower().split()[:2]
    contexts = (
        [*before, placeholder],
        [*before[-1:], placeholder, *after[:1]],
        [placeholder, *after],
    )
    patterns = [" ".join(context) for context in contexts if len(context) == 3]
    if before and before[-1].endswith(":"):
        patterns.append(f"{before[-1]} {placeholder}")
    if _MIN_DISTINCTIVE_LENGTH <= len(identifier) <= _MAX_SHAPE_LENGTH:
        patterns.append(re.sub(r"[^\W\d]", "a", identifier))
    return [re.sub(r"\d", "9", pattern) for pattern in patterns]


def _select_trusted_patterns(
    edges_df: DataFrame, labelled_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    pattern_stats_df = (
        skew_aware_join(edges_df, labelled_df, ["instance"], "left")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("instances"), F.sum("confidence").alias("trust"))
    )
    weight = F.coalesce("trust", F.col("instances") * config.unknown_weight)
    pii_stats = F.when(
        F.col("kind") != HARMLESS, F.struct("trust", "instances", "kind")
    )
    return (
        pattern_stats_df.groupBy("pattern")
        .agg(F.max(pii_stats).alias("best"), F.sum(weight).alias("weight"))
        .withColumn("confidence", F.col("best.trust") / (F.col("weight") + 1))
        .filter(F.col("confidence") >= config.least_confidence)
        .filter(F.col("best.instances") >= config.least_instances)
        .select("pattern", "best.kind", "confidence")
    )


def _bootstrap_from_seeds(
    mentions_df: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled instances and trusted patterns, each with a kind and confidence."""
    edges_df = mentions_df.select("instance", F.explode("patterns").alias("pattern"))
    edges_df = materialize_as_parquet(edges_df.distinct())
    grouped_seeds = mentions_df.filter(F.col("kind").isNotNull()).groupBy("instance")
    labelled_df = materialize_as_parquet(
        grouped_seeds.agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    for _ in range(config.iterations):
        unlabelled_df = skew_aware_join(
            edges_df, labelled_df, ["instance"], "left_anti"
        )
        newly_labelled_df = materialize_as_parquet(
            skew_aware_join(
                unlabelled_df,
                _select_trusted_patterns(edges_df, labelled_df, config),
                ["pattern"],
            )
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("instance", "best.*")
        )
        if newly_labelled_df.isEmpty():
            break
        labelled_df = labelled_df.unionByName(newly_labelled_df)
    return labelled_df, _select_trusted_patterns(edges_df, labelled_df, config)


def _materialize_mentions(documents: DataFrame) -> DataFrame:
    # Prefilter so that texts that cannot contain a seed or a candidate skip the Python UDF.
    filtered_df = documents.filter(F.col("text").rlike(PREFILTER_PATTERN))
    return materialize_as_parquet(
        filtered_df.select(
            document_key(), F.inline(map_text(_extract_mentions, _MENTIONS_SCHEMA))
        )
    )


def learn_patterns(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each trusted ``pattern`` in the corpus, with its ``kind`` and ``confidence``."""
    _, patterns_df = _bootstrap_from_seeds(_materialize_mentions(documents), config)
    return patterns_df


def _collect_spans_by_document(
    documents: DataFrame, config: BootstrapConfig
) -> DataFrame:
    mentions_df = _materialize_mentions(documents)
    instances_df, _ = _bootstrap_from_seeds(mentions_df, config)
    seeds_df = mentions_df.filter(F.col("kind").isNotNull()).withColumns(
        {"confidence": F.lit(1.0), "learnt": F.lit(False)}
    )
    candidates_df = mentions_df.filter(F.col("kind").isNull()).drop("kind")
    learnt_df = skew_aware_join(candidates_df, instances_df, ["instance"])
    span = F.struct("start", "end", "kind", "learnt", "confidence")
    return (
        seeds_df.unionByName(learnt_df.withColumn("learnt", F.lit(True)))
        .filter(F.col("kind") != HARMLESS)
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and sorted ``spans`` for each ``(doc_id, text)`` row, including duplicates.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``confidence``, and a
    ``learnt`` flag that is set if it was inferred from patterns. Seeds of different kinds may
    overlap; learnt spans never overlap another span. Null and empty texts have no spans, IDs may be
    null, and other columns are ignored.
    """
    spans_df = _collect_spans_by_document(documents, config)
    joined_df = skew_aware_join(
        documents.select(document_key()), spans_df, [DOCUMENT_KEY_COLUMN], "left"
    )
    return joined_df.select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])


def redact_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_personal_data` span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. All rows and other columns
    are preserved. Texts without detected PII, including nulls, are unchanged.
    """

    @F.arrow_udf("binary")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        masked = [
            (
                _mask_spans(text.decode(errors="replace"), spans).encode()
                if spans
                else text
            )
            for text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]
        return pa.array(masked, pa.binary())

    spans_df = materialize_as_parquet(_collect_spans_by_document(documents, config))
    joined_df = sparse_join(
        key_documents(documents),
        spans_df,
        DOCUMENT_KEY_COLUMN,
        "left",
        broadcast_rows=0,
    )
    text_to_redact = F.when(
        F.col("spans").isNotNull(), F.col("row.text").cast("binary")
    )
    redacted_text = F.coalesce(mask(text_to_redact, "spans").cast("string"), "row.text")
    return joined_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
