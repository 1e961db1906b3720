"""Rule-based detection of PII by format alone, providing the seeds for pattern learning."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _contains_digit(match: str) -> bool:
    return bool(_extract_digits(match))


class _SeedRule(NamedTuple):
    """A detection rule whose ``pattern`` runs only if the text contains one of the ``cues``."""

    kind: str
    cues: Sequence[str]
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]


# The leading assertions in the email and IP patterns keep the search linear-time without
# changing what matches.
_EMAIL_PATTERN = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_SECRET_ASSIGNMENT_PATTERN = r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key)[\"']? ?[:=] ?[\"']?\K[a-z0-9_+/-]{12,}"
_SEED_RULES = (
    _SeedRule("email", "@", regex.compile(_EMAIL_PATTERN), bool),
    _SeedRule(
        "ip", ".", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address
    ),
    _SeedRule(
        "card", "0123456789", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card
    ),
    _SeedRule("phone", "+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
    _SeedRule(
        "secret", ":=", regex.compile(_SECRET_ASSIGNMENT_PATTERN), _contains_digit
    ),
    # The documented format of an AWS access key ID.
    _SeedRule("secret", ["AKIA"], regex.compile(r"AKIA[0-9A-Z]{16}"), bool),
)
# Every valid match of a seed rule contains a match of this pattern.
PREFILTER_PATTERN = "[0-9@]|AKIA"


def find_seed_spans(text: str) -> list[Span]:
    """Return each rule's validated leftmost matches as ``(kind, start, end)``, in code points."""
    return [
        (rule.kind, *match.span())
        for rule in _SEED_RULES
        if any(cue in text for cue in rule.cues)
        for match in rule.pattern.finditer(text)
        if rule.is_valid(match[0])
    ]
