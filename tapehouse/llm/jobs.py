"""Jobs that run the corpus operators on the tables in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding, label) as Parquet.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm import bpe
from tapehouse.llm.chat import format_conversations
from tapehouse.llm.decontamination import flag_contaminated
from tapehouse.llm.embedding_dedup import find_embedding_components
from tapehouse.llm.jaccard import find_jaccard_components
from tapehouse.llm.licenses import scan_licenses
from tapehouse.llm.pii import find_personal_data
from tapehouse.llm.pii_seeds import BASE_KINDS
from tapehouse.llm.quality import fit_quality_classifier
from tapehouse.llm.toxicity import fit_toxicity_classifier
from tapehouse.llm.url_rules import (
    ALLOW,
    BLOCK,
    extract_host,
    classify_urls,
    match_site_rules,
    mine_block_rules,
)
from tapehouse.operators.joins import skew_aware_join
from tapehouse.sources.tables import table_path

# Site policy for the crawl, as (host, path prefix, verdict).
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Hostname keywords that mark a site as spam.
SPAM_WORDS = (
    "ads",
    "bets",
    "casino",
    "lottery",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (np.asarray(ids.values).astype("<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    vocabulary = bpe.Vocabulary.load(spark, ranks_path)
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(documents, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("token_ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def chat_trees(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Format all conversations as prefix tree nodes for training."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, bpe.Vocabulary.load(spark, ranks_path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (higher is better) and keep flag, using no labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_quality_classifier(documents)
        .score(documents)
        .select("doc_id", "score", "keep")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's validated PII (counts by kind and a digest) and all spans as text."""
    kinds = F.array(*map(F.lit, BASE_KINDS))

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            kind_order = F.array_position(F.array_append(kinds, span.kind), span.kind)
            text = F.concat_ws(":", span.kind, span.start, span.end)
            return F.struct(kind_order, span.start, text.alias("text"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("bigint")

    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: ~span.learnt & span.kind.isin(*BASE_KINDS)
    )
    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(F.col("base")), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching item ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: Sequence[tuple[str, str, str]] = SITE_RULES,
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Allow or block each page by the site ``policy``, falling back to rules mined from the crawl.

    For mining, a URL is labelled blocked if its site rule blocks it or its host has a spam word.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in policy))
    site_rules = spark.range(1).select(F.inline(rules)).toDF("host", "path", "verdict")
    is_spam = F.arrays_overlap(F.split(extract_host(), "[.-]"), F.lit(list(spam_words)))
    labelled = skew_aware_join(
        pages, match_site_rules(pages, site_rules), ["url"], "left"
    ).select("url", (F.col("verdict").eqNullSafe(BLOCK) | is_spam).alias("blocked"))
    return classify_urls(pages, site_rules, mine_block_rules(labelled)).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate components at a 75% Jaccard threshold over five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_toxicity_classifier(
        documents, read_training_labels(spark, data_dir)
    )
    return classifier.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, license labels and top priority as a score."""

    def format_labels(column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.col(column)["label"])), ",")

    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection.base)
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("detections").alias("labels"),
        F.coalesce(F.array_max("detections.priority") / 100, F.lit(0.0)).alias("score"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and component within its label, at cosine >= 0.93."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))
