"""Corpus preprocessing: toxicity filter, deduplication, decontamination, redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the columns of ``docs``.

Every stage returns empty output for empty input and processes texts without truncation. Until
tokenization, extra columns pass through regardless of their names. Null or empty texts are retained
and produce no tokens. Rows with a null ID are filtered on their text but never deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm import bpe
from tapehouse.llm.decontamination import decontaminate
from tapehouse.llm.jaccard import drop_near_duplicates
from tapehouse.llm.jobs import read_corpus_table, read_training_labels
from tapehouse.llm.pii import redact_personal_data
from tapehouse.llm.toxicity import fit_toxicity_classifier
from tapehouse.sinks.tables import write_table
from tapehouse.workspace import resolve_output_dir, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the input corpus and drop the documents it flags.

    The 0.5 score threshold is inclusive. Duplicate rows are either all kept or all dropped.
    """
    return fit_toxicity_classifier(
        docs, read_training_labels(spark, sf_dir)
    ).keep_clean(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    The 75% similarity threshold is inclusive. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, including all their duplicate rows."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII from ``text`` and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including duplicates."""
    encoded = bpe.encode(docs, bpe.Vocabulary.load(spark))
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``; each stage reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
