"""Weak-supervision labeling functions that vote on whether a candidate span is PII.

A labeler returns 1 for PII, -1 for non-PII, or 0 to abstain. Labelers are cheap heuristics and may be noisy: their
accuracies are estimated from their agreement with each other.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from gaugeworks.llm.pii_candidates import (
    BASE_KINDS,
    HONORIFICS,
    Span,
    extract_digits,
    is_card,
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_LETTERS = re.compile(r"[^\W\d_]+")

# Context keywords: cues for each PII kind, cues for non-personal identifiers, and units that follow a quantity.
_CALL_CUES = (
    "call cell contact fax mobile phone tel telefon telephone teléfono téléphone"
)
_ACCOUNT_CUES = "account amex card carte cuenta iban karte konto mastercard passport ssn tarjeta visa"
_CUES = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": "contact email mail write",
        "ip": "address client host ip server",
        "card": _ACCOUNT_CUES,
        "phone": _CALL_CUES,
        "contact": f"{_CALL_CUES} email mail",
        "account": f"{_ACCOUNT_CUES} {_CALL_CUES}",
        "secret": "apikey bearer key passwd password pwd secret token",
        "device": "address client ip ipv mac",
        "birthdate": "birth birthday born dob geboren nacido nacimiento naissance né née",
        "address": "address deliver live lives resides ship",
        "name": " ".join(HONORIFICS)
        + " dear name named patient regards signed sincerely",
    }.items()
}
_NEGATIVE_CUES = frozenset(
    "build checksum commit doi hash invoice isbn order serial sha sku tracking version".split()
)
_UNITS = frozenset(
    "bytes dollars eur euros items km miles ms people rows seconds usd views".split()
)

# Typical formats for PII kinds that are classified by labeler votes.
_FORMATS = {
    "contact": re.compile(
        r"(?:\+\d+[ .-]?)?(?:\(\d+\) ?\d+[ .-]|\d{3}([.-])\d{3}\1)\d{4}|\+.+|.+[\[(]at[\])].+"
    ),
    "account": re.compile(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{3}-\d\d-\d{4}"),
    "secret": re.compile(
        r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:AIza|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-)[\w-]{16,}"
    ),
    "device": re.compile(r"\w\w(?::\w\w){5}|\w+(?::\w+){7}|[23fF]\w{3}[\w:]*::[\w:]+"),
}
_PLACEHOLDER = re.compile(
    r"[<{$%].*|(.)(?:\1|\W)*+|0?123456\d*|(?i:changeme|example|redacted|your[_-].*)"
)


class Candidate(NamedTuple):
    """A candidate span with its text, its lowercased words, and the context words before and after it."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, span: Span, text: str) -> "Candidate":
        _, start, end = span
        value = text[start:end]
        snippets = (
            value,
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + _CONTEXT_CHARS],
        )
        words, before, after = (
            _LETTERS.findall(snippet.lower()) for snippet in snippets
        )
        return cls(span, value, words, before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS])

    @property
    def kind(self) -> str:
        return self.span.kind


Labeler = Callable[[Candidate], int]


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase word lists. The defaults are minimal; pass larger lists that cover the corpus languages."""

    given_names: frozenset[str] = frozenset(
        """ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma
        françois hans isabel james jane javier jean jennifer john josé joseph juan julia karen klaus laura linda lucía
        luis manuel maria marie mary maría michael miguel mohammed nicolas olivia patricia paul peter pierre richard
        robert sabine sarah sophie stefan susan thomas ursula wei william wolfgang""".split()
    )
    surnames: frozenset[str] = frozenset(
        """anderson becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia garcía gonzález
        hoffmann johnson jones khan kim lee lefebvre lópez martin martínez meyer miller moore moreau müller nguyen patel
        pérez rodríguez schmidt schneider singh smith sánchez taylor wagner wang weber williams wilson zhang""".split()
    )
    street_words: frozenset[str] = frozenset(
        "ave avenue blvd boulevard court drive lane place rd road square street terrace way".split()
    )
    impersonal_words: frozenset[str] = frozenset(
        """airport association bank city college company corporation county foundation hospital hotel inc institute
        island library license ltd museum park public river school software states street university""".split()
    )
    mail_endings: frozenset[str] = frozenset("com de edu es fr gov net org uk".split())


def default_labelers(gazetteer: Gazetteer) -> dict[str, Labeler]:
    """Return the built-in regex, gazetteer and context labelers, keyed by name."""

    def make_labeler(
        kind: str, vocabulary: frozenset[str], word_slice: slice, vote: int = 1
    ) -> Labeler:
        return lambda found: vote * (
            found.kind == kind and not vocabulary.isdisjoint(found.words[word_slice])
        )

    return {
        "regex: usual format": _vote_on_format,
        "regex: check digits": _vote_on_checksum,
        "regex: placeholder": lambda found: -bool(_PLACEHOLDER.fullmatch(found.value)),
        "regex: mixed characters": _vote_on_character_mix,
        "regex: repeated word": lambda found: -(
            found.kind == "name" and len(set(found.words)) < len(found.words)
        ),
        "gazetteer: given name": make_labeler("name", gazetteer.given_names, slice(1)),
        "gazetteer: surname": make_labeler("name", gazetteer.surnames, slice(-2, None)),
        "gazetteer: impersonal word": make_labeler(
            "name", gazetteer.impersonal_words, slice(None), -1
        ),
        "gazetteer: street": make_labeler(
            "address", gazetteer.street_words, slice(1, None)
        ),
        "gazetteer: mail ending": make_labeler(
            "email", gazetteer.mail_endings, slice(-1, None)
        ),
        "context: cue": _vote_on_context_cue,
        "context: counter-cue": lambda found: -(
            not _NEGATIVE_CUES.isdisjoint(found.before[-2:])
        ),
        "context: unit": lambda found: -(
            found.kind != "name" and not _UNITS.isdisjoint(found.after[:1])
        ),
    }


def _vote_on_format(found: Candidate) -> int:
    return int(
        found.kind in BASE_KINDS
        or found.kind in _FORMATS
        and bool(_FORMATS[found.kind].fullmatch(found.value))
    )


def _vote_on_checksum(found: Candidate) -> int:
    """Validate cards with Luhn and IBANs with mod 97. Abstain on a Luhn failure, since it may be a typo."""
    if found.kind not in ("card", "account"):
        return 0
    if not found.words:
        return int(len(extract_digits(found.value)) > 13 and is_card(found.value))
    iban = found.value.replace(" ", "")
    return (
        1
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        else -1
    )


def _vote_on_character_mix(found: Candidate) -> int:
    """After a cue like "password:", vote 1 for mixed letters and digits, or -1 for no digits (likely prose or code)."""
    if found.kind != "secret" or not _vote_on_context_cue(found):
        return 0
    return int(bool(found.words)) if extract_digits(found.value) else -1


def _vote_on_context_cue(found: Candidate) -> int:
    return int(
        not _CUES[found.kind].isdisjoint(
            found.before[-2:] if found.kind == "name" else found.before
        )
    )
