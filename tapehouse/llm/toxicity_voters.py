"""Lexicon and regex labelling functions for toxicity detection."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

STEM_LENGTHS = (4, 5, 6, 7)

_BYTE_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_UNICODE_PUNCTUATION = re.compile(r"[\xa0-\xbf -⁯　-〃]")

# Common abusive terms by category, in English, German, Spanish and French.
LEXICONS = {
    "name_calling": """idiot idiots moron morons imbecile loser losers fool clown cretin jerk dimwit
        halfwit trottel depp dummkopf vollidiot idiota imbécil payaso tarado crétin abruti
        imbécile""",
    "contempt": """stupid pathetic worthless disgusting dumb brainless despicable repulsive
        erbärmlich wertlos widerlich estúpido patético asqueroso minable débile répugnant""",
    "dehumanising": """scum trash vermin filth subhuman degenerate parasites abschaum ungeziefer
        gesindel escoria gentuza ordure vermine racaille""",
    "profanity": """fuck fucking shit bullshit asshole bitch bastard scheiße arschloch mierda
        cabrón gilipollas merde connard salaud""",
}

# (trigger words, regex) pairs. A regex runs on the lowercased tokens only if a trigger is present.
PATTERNS = {
    "personal_attack": (
        "you",
        r"\byou (?:are |re )?(?:such |so |just )?(?:an? )?(?:idiot|moron|loser|joke|stupid|dumb)\b",
    ),
    "threat": (
        "kill hurt destroy",
        r"\b(?:will|ll|gonna|going to) (?:kill|hurt|destroy) you\b",
    ),
    "death_wish": (
        "yourself die dead",
        r"\b(?:kill yourself|(?:go|hope you) die|drop dead)\b",
    ),
    "silencing": (
        "shut nobody hell",
        r"\b(?:shut (?:up|your mouth)|nobody likes you|go to hell)\b",
    ),
    "exclusion": (
        "belong kind",
        r"\b(?:(?:don t|do not) belong here|your kind (?:is|are))\b",
    ),
}

# (minimum hits, maximum words per hit) pairs, with hits counted across all lexicons.
FREQUENCY_THRESHOLDS = {
    "noticeable_abuse": (1, 150),
    "repeated_abuse": (2, 300),
    "dense_abuse": (2, 100),
    "sustained_abuse": (3, 200),
}


def tokenize(text: bytes) -> list[bytes]:
    normalized = _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower())
    return normalized.encode().translate(_BYTE_TRANSLATION_TABLE).split()


def _word_set(words: str) -> frozenset[bytes]:
    return frozenset(words.encode().split())


def _build_default_lexicons() -> dict[str, frozenset[bytes]]:
    return {name: _word_set(words) for name, words in LEXICONS.items()}


def _compile_default_patterns() -> dict[str, tuple[frozenset[bytes], re.Pattern]]:
    return {
        name: (_word_set(triggers), re.compile(pattern.encode()))
        for name, (triggers, pattern) in PATTERNS.items()
    }


@dataclass(frozen=True)
class LabellingFunctions:
    """Curated lexicons and patterns, plus words and stems learnt from labelled documents."""

    lexicons: Mapping[str, frozenset[bytes]] = field(
        default_factory=_build_default_lexicons
    )
    patterns: Mapping[str, tuple[frozenset[bytes], re.Pattern]] = field(
        default_factory=_compile_default_patterns
    )
    learnt_words: frozenset[bytes] = frozenset()
    learnt_stems: tuple[bytes, ...] = ()

    @property
    def names(self) -> list[str]:
        learnt_names = ["learnt_words", "learnt_stems"]
        return [*self.lexicons, *learnt_names, *self.patterns, *FREQUENCY_THRESHOLDS]

    def vote(self, words: list[bytes], distinct_words: set[bytes]) -> list[bool]:
        """Return one vote per labelling function, in the order of `names`."""
        lexicon_matches = [
            distinct_words & lexicon for lexicon in self.lexicons.values()
        ]
        stem_matches = {
            word for word in distinct_words if word.startswith(self.learnt_stems)
        }
        learnt_matches = [distinct_words & self.learnt_words, stem_matches]
        abusive_words = set().union(*lexicon_matches, *learnt_matches)
        hits = sum(map(abusive_words.__contains__, words)) if abusive_words else 0
        pattern_votes = [
            not triggers.isdisjoint(distinct_words)
            and pattern.search(b" ".join(words)) is not None
            for triggers, pattern in self.patterns.values()
        ]
        frequency_votes = [
            hits >= max(min_hits, len(words) / words_per_hit)
            for min_hits, words_per_hit in FREQUENCY_THRESHOLDS.values()
        ]
        # A learnt term may be an artefact of the labelled sample, so require more than one hit.
        learnt_votes = [bool(matches) and hits > 1 for matches in learnt_matches]
        return [
            *map(bool, lexicon_matches),
            *learnt_votes,
            *pattern_votes,
            *frequency_votes,
        ]
