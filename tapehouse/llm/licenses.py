"""License detection using ordered signature rules.

Text is normalised to lower-case words, so punctuation, comment markers and line breaks are
ignored. A rule's regular expression runs only if the text contains the rule's keyword. When one
detection is nested in another, priority determines whether it is reported.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.tasks import map_text

# Phrases that are always reported, even when nested in another detection, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BASE_PRIORITY = 50
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = """struct<n_words: bigint, detections: array<struct<
    first_word: bigint, end_word: bigint, label: string, priority: int, base: boolean
>>>"""


class Rule(NamedTuple):
    """``pattern`` matches whole words joined by single spaces; ``priority`` is from 1 to 100."""

    label: str
    priority: int
    keyword: str
    pattern: str
    base: bool = False


class Detection(NamedTuple):
    first_word: int
    end_word: int
    label: str
    priority: int
    base: bool


def load_default_rules() -> list[Rule]:
    """Return the base phrase rules, followed by the rules in ``license_rules.txt``."""
    rules = [
        Rule(label, _BASE_PRIORITY, phrase.split()[0], phrase, base=True)
        for phrase, label in BASE_PHRASES.items()
    ]
    for line in (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if line and not line.startswith("#"):
            label, priority, keyword, pattern = line.split(maxsplit=3)
            rules.append(Rule(label, int(priority), keyword, pattern))
    return rules


class LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._gated: dict[bytes, list[tuple[int, Rule, re.Pattern]]] = {}
        for index, rule in enumerate(rules):
            pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self._gated.setdefault(rule.keyword.encode(), []).append(
                (index, rule, pattern)
            )
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and the unsuppressed detections, ordered by position."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        return len(words), (
            _suppress_nested_detections(self._detect(words, keywords))
            if keywords
            else []
        )

    def _detect(
        self, words: list[bytes], keywords: Iterable[bytes]
    ) -> Iterator[Detection]:
        padded_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        for _, rule, pattern in sorted(
            entry for word in keywords for entry in self._gated[word]
        ):
            for match in pattern.finditer(padded_text):
                first_word, end_word = np.searchsorted(
                    space_offsets, match.span()
                ).tolist()
                yield Detection(
                    first_word, end_word, rule.label, rule.priority, rule.base
                )


def _suppress_nested_detections(detections: Iterable[Detection]) -> list[Detection]:
    """Drop non-base detections nested in one of equal or higher priority; ties keep the first."""
    retained, active = [], []
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, -d.priority)
    ):
        active = [outer for outer in active if outer.end_word > detection.first_word]
        is_covered = any(
            outer.end_word >= detection.end_word
            and outer.priority >= detection.priority
            for outer in active
        )
        if detection.base or not is_covered:
            retained.append(detection)
            active.append(detection)
    return retained


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan the full ``text`` of each document and add ``n_words`` and ``detections`` columns.

    A detection covers the zero-based word range [``first_word``, ``end_word``). It includes its
    rule's ``label`` and ``priority``, and a ``base`` flag for base phrases. Null text has zero
    words. All rows and other columns are preserved; existing columns with either output name are
    overwritten. No shuffle is required.
    """
    scanner = LicenseScanner(load_default_rules() if rules is None else rules)
    scanned_df = documents.withColumn(
        "detections", map_text(scanner.scan, _SCAN_SCHEMA)
    )
    return scanned_df.withColumns(
        {name: F.col("detections")[name] for name in ("n_words", "detections")}
    )
