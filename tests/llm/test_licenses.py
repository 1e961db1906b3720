import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.llm.licenses import (
    Rule,
    LicenseScanner,
    load_default_rules,
    scan_licenses,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, create_corpus_df

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "GNU General\n * Public License, version 3.": ["gpl-3.0", "gpl"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0", "apache"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa", "cc-by"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "the 3-Clause BSD License or the MIT License": ["bsd-3-clause", "mit"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This text is not in the public domain.": ["not-licensed"],
    "Copyright (c) 2020 Someone. Tous droits réservés.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "They submit licenses to a general public; mit licenseé, acc by.": [],
}


@pytest.mark.parametrize("text, labels", NOTICES.items())
def test_scan_returns_most_specific_labels(text, labels):
    _, detections = LicenseScanner(load_default_rules()).scan(text.encode())
    assert [detection.label for detection in detections] == labels


def test_default_rule_set_has_over_200_unique_rules():
    rules = load_default_rules()
    assert len(set(rules)) == len(rules) > 200


@settings(max_examples=1_500, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sampled_from(load_default_rules()), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    alphabet = string.ascii_lowercase + string.digits + " éêóú©"
    text = data.draw(st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet))
    assert LicenseScanner([rule]).scan(text.encode())[1]


def test_suppression_requires_containment_and_equal_or_higher_priority():
    rules = [
        Rule("outer", 50, "a", "a b c"),
        Rule("tied", 50, "a", "a b c"),
        Rule("weak inner", 50, "b", "b"),
        Rule("strong inner", 60, "c", "c"),
        Rule("crossing", 10, "d", "c d"),
        Rule("gated", 99, "absent", "a"),
    ]
    _, detections = LicenseScanner(rules).scan(b"x a b c d")
    assert [detection[:3] for detection in detections] == [
        (1, 4, "outer"),
        (3, 5, "crossing"),
        (3, 4, "strong inner"),
    ]


def test_scan_licenses_handles_edge_case_rows(spark):
    cases = [
        (None, None, 0, []),
        (1, "", 0, []),
        *[(2, "cc_by CC-BY é", 5, [0, 2])] * 2,
        (3, "word " * 300_000 + "MIT license", 300_002, [300_000]),
    ]
    docs_df = spark.createDataFrame([case[:2] for case in cases], DOCUMENTS_SCHEMA)
    scanned_df = scan_licenses(
        docs_df.withColumns({"detections": F.lit(1), "n_words": F.lit(1)})
    )
    assert_same_rows(
        scanned_df.select("doc_id", "text", "n_words", "detections.first_word"), cases
    )
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
