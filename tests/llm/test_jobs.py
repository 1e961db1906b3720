"""Tests for the LLM jobs and the corpus pipeline on the sample corpus."""

import hashlib
import re
import struct
import zlib

import pytest

import corpus_pipeline
from tapehouse.llm import jobs
from tapehouse.llm.__main__ import main
from tapehouse.llm.licenses import BASE_PHRASES
from tapehouse.workspace import materialize_as_parquet
from tests.comparison import assert_same_rows
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_pii import reference_pii_spans
from tests.llm.texts import TextGenerator, collect_column_by_id


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> list[str]:
    return collect_column_by_id(
        jobs.read_corpus_table(spark, sample_dir, "documents"), "text"
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_digests_match_tiktoken(spark, sample_dir, texts, tiktoken_encoding):
    expected = []
    for doc_id, text in enumerate(texts):
        ids = tiktoken_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text.encode())))
    assert_same_rows(jobs.token_digests(spark, sample_dir), expected)


def test_personal_data_report_includes_all_base_spans(spark, sample_dir, texts):
    rows = jobs.personal_data_report(spark, sample_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        base_spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        assert row.base_sha256 == sha256(",".join(base_spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))


def test_license_report_counts_all_base_phrases(spark, sample_dir, texts):
    rows = jobs.license_report(spark, sample_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.encode().split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_near_duplicate_classes_match_brute_force(spark, sample_dir, texts):
    assert_same_rows(
        jobs.near_duplicate_classes(spark, sample_dir), brute_force_clusters(texts)
    )


def test_spam_hosts_are_blocked_when_no_site_rule_matches(spark, large_sample_dir):
    for row in (
        jobs.url_verdicts(spark, large_sample_dir).filter("rule IS NULL").collect()
    ):
        assert (row.verdict == "block") == any(
            word in row.host for word in jobs.SPAM_WORDS
        )


@pytest.mark.parametrize(
    "job, rows, flagged, truth",
    [
        # Some low-quality documents are labelled toxic, but garbling removed their toxic words.
        (
            jobs.toxicity_scores,
            "held_out AND quality >= toxic",
            "predicted = 1",
            "toxic = 1",
        ),
        (jobs.quality_scores, "true", "NOT keep", "quality = 0"),
    ],
)
def test_classifier_precision_and_recall_on_unseen_labels(
    spark, large_sample_dir, job, rows, flagged, truth
):
    labels_df = jobs.read_corpus_table(spark, large_sample_dir, "labels")
    scored_df = job(spark, large_sample_dir).join(labels_df, "doc_id").filter(rows)
    outcomes = [tuple(row) for row in scored_df.selectExpr(flagged, truth).collect()]
    true_positives = outcomes.count((True, True))
    assert true_positives / (true_positives + outcomes.count((True, False))) > 0.95
    assert true_positives / (true_positives + outcomes.count((False, True))) > 0.95


def test_training_labels_exclude_holdout_set(spark, sample_dir):
    doc_ids = collect_column_by_id(
        jobs.read_training_labels(spark, sample_dir), "doc_id"
    )
    assert doc_ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in doc_ids)


def test_cli_writes_job_output(spark, sample_dir, out_dir, texts):
    main(["benchmark_contamination", sample_dir, out_dir])
    flags = collect_column_by_id(
        spark.read.parquet(f"{out_dir}/benchmark_contamination"), "contaminated"
    )
    items = collect_column_by_id(
        jobs.read_corpus_table(spark, sample_dir, "benchmark"), "text"
    )
    matches = [any(item in text for item in items) for text in texts]
    assert any(matches) and all(
        flag for flag, matched in zip(flags, matches, strict=True) if matched
    )


def write_corpus(
    spark, corpus_dir, documents: list[tuple], benchmark: list[tuple]
) -> str:
    for table, rows, schema in (
        (
            "documents",
            documents,
            "doc_id bigint, text string, n_chars bigint, score string",
        ),
        ("labels", [], "doc_id bigint, toxic int"),
        ("benchmark", benchmark, "item_id bigint, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(
            str(corpus_dir / f"{table}.parquet")
        )
    return str(corpus_dir)


def test_pipeline_stages_filter_redact_and_tokenize(spark, tmp_path, tiktoken_encoding):
    # The toxic text and the email address are synthetic test data.
    generator = TextGenerator(17)
    item, texts = generator.text(30), {n: generator.prose(20) for n in range(200)}
    texts |= {200: None, 201: "", None: generator.prose(5), 202: generator.prose(4_000)}
    texts |= {203: "Write to kim@example.org today."}
    toxic = {
        n: generator.sprinkled(generator.prose(8), ["idiot", "scum"])
        for n in range(300, 320)
    }
    duplicates = {400: texts[0], 401: generator.altered(texts[1], 2)}
    contaminated = {500: f"{generator.prose(9)} {generator.altered(item, 2)}"}
    rows = [
        (n, text, None, "kept")
        for n, text in (texts | toxic | duplicates | contaminated).items()
    ]
    corpus_dir = write_corpus(spark, tmp_path, [*rows, rows[-1]], [(0, item)])

    docs_df = jobs.read_corpus_table(spark, corpus_dir, "documents")
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, contaminated, {}]
    ):
        input_df = docs_df
        docs_df = materialize_as_parquet(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        assert collect_column_by_id(dropped_df, "doc_id") == list(expected_dropped)

    encoded = corpus_pipeline.tokenize(spark, docs_df, corpus_dir).collect()
    expected = texts | {200: "", 203: "Write to <EMAIL> today."}
    assert {
        row.doc_id: tiktoken_encoding.decode(row.token_ids) for row in encoded
    } == expected


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
