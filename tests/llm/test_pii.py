"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from tapehouse.llm.pii_seeds import BASE_KINDS, find_seed_spans
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_column_by_id,
    create_corpus_df,
)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return spans of the base PII kinds using a simple, unoptimized reference implementation."""

    def extract_digits(match: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", match)))

    def is_luhn_valid(match: str) -> bool:
        products = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(product // 10 + product % 10 for product in products) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_.@+- (é٣1",
    "a@b.c",
    "1.2.3.4",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


@settings(max_examples=3_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join))
def test_seed_spans_match_reference_implementation(text):
    assert [
        span for span in find_seed_spans(text) if span[0] in BASE_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "steps, expected", [(1, ["555-0177"]), (3, ["555-0177", "555-0188"])]
)
def test_bootstrapping_learns_new_contexts_from_seeds(spark, steps, expected):
    texts = [
        "Please call me on 555-0177 today.",
        "The night desk 555-0188 is closed.",
        "The part number 555-0199 is sold out.",
        "Please call me on 2031-05-17 instead.",
        *(f"Or call me on +1 202 555 01{n:02d}" for n in range(20)),
        *(f"Do call me on 555-01{n:02d}" for n in range(10)),
        *(f"Our night desk 555-01{n:02d}" for n in range(10)),
    ]
    spans_by_doc = collect_column_by_id(
        find_personal_data(
            create_corpus_df(spark, texts), BootstrapConfig(iterations=steps)
        ),
        "spans",
    )
    detected = [
        (text[span.start : span.end], span.kind, span.learnt)
        for text, spans in zip(texts[:4], spans_by_doc)
        for span in spans
    ]
    assert detected == [(number, "phone", True) for number in expected]


def test_adjacent_numbers_are_detected_by_learned_formats(spark):
    cards = [f"4000{n:012d}" for n in range(100) if find_seed_spans(f"4000{n:012d}")]
    texts = ["+1 (202) 555-0199 4111111111111111", *cards]
    texts += [f"+1 (202) 555-010{n}" for n in range(10)]
    assert (
        collect_column_by_id(
            redact_personal_data(create_corpus_df(spark, texts)), "text"
        )[0]
        == "<PHONE> <CARD>"
    )


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    texts = ["See page 1234567", *["See page +1 202 555 0100"] * 200]
    assert (
        collect_column_by_id(
            find_personal_data(create_corpus_df(spark, texts)), "spans"
        )[0]
        == []
    )
    assert learn_patterns(create_corpus_df(spark, texts)).isEmpty()


def test_non_pii_numbers_lower_pattern_confidence(spark):
    texts = [
        f"{prefix} +1 202 555 010{n}"
        for n in range(4)
        for prefix in ("ring me", "see also")
    ]
    texts += [f"see also 2031-05-1{n}" for n in range(3)]
    expected = [("ring me <number>", "phone", 0.8), ("+9 999 999 9999", "phone", 0.8)]
    assert_same_rows(learn_patterns(create_corpus_df(spark, texts)), expected)


def test_redaction_handles_edge_cases_and_preserves_other_data(spark, either_join):
    long_text = f"{TextGenerator(12).prose(8_000)} {'a' * 200_000} {'7' * 200_000} {'a-' * 100_000} @"
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 kim@example.org, 10.0.0.7", "😀 <EMAIL>, <IP>"),
        (3, "+1.22.33.44.55 overlaps", "<PHONE> overlaps"),
        (3, "Card 4111-1111-1111-1111.", "Card <CARD>."),
        *[(4, 'token = "0a1b2c3d4e5f6a7b"', 'token = "<SECRET>"')] * 2,
        (4, f"Use AKIA{'MADEUP' * 2}1234 now", "Use <SECRET> now"),
        (5, "Version 2.0 of 1999, 300.1.1.1", "Version 2.0 of 1999, 300.1.1.1"),
        (6, f"{long_text} kim@example.org", f"{long_text} <EMAIL>"),
    ]
    extra_columns = {name: F.lit(1) for name in ("spans", "row", "kind")}
    docs_df = spark.createDataFrame(
        [case[:2] for case in cases], DOCUMENTS_SCHEMA
    ).withColumns(extra_columns)
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df, [(doc_id, text, 1, 1, 1) for doc_id, _, text in cases]
    )
    assert find_personal_data(docs_df).count() == len(cases)


def test_empty_corpus_returns_no_rows(spark):
    empty_df = create_corpus_df(spark, [])
    assert (
        find_personal_data(empty_df).collect()
        == redact_personal_data(empty_df).collect()
        == []
    )
