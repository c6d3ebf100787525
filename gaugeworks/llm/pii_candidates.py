"""Find text spans that are, or might be, PII. Every pattern runs in time linear in the text length."""

import re
import string
from collections.abc import Collection, Iterator
from itertools import groupby
from typing import NamedTuple

# Kinds detected by a strict pattern alone, in the order used for spans with the same start.
BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds that require the classifier: contact details, account and identity numbers, credentials, hardware and
# IPv6 addresses, dates of birth, street addresses and personal names.
CLASSIFIED_KINDS = (
    "contact",
    "account",
    "secret",
    "device",
    "birthdate",
    "address",
    "name",
)

HONORIFICS = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sir".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Apart from e-mail addresses and names, every match contains one of these characters, so other lines can be skipped.
_TRIGGER_CHAR = re.compile(r"[0-9:=\[(]")

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_NAME_SEQUENCE = re.compile(
    rf"{_CAPITALISED}(?:(?:\.(?:(?<=Mr\.|Ms\.|Dr\.)|(?<=Mrs\.)|(?<=Prof\.)))?[ -]{_CAPITALISED})++"
)
_NAME_WORD = re.compile(rf"{_CAPITALISED}(?:-{_CAPITALISED})*+")
# Words that separate names and may also be capitalised in headlines.
_NAME_SEPARATORS = HONORIFICS | frozenset(
    "and avec et for from mit of oder or und versus with".split()
)
# Unquoted text after a colon is more likely to be prose than a value, unless it contains a digit.
_ASSIGNMENT = r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))"""
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "contact",
            r"(?<![\w+])((?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3,4}[ .-])\d{3,4}[ .-]\d{4})(?!\w)",
        ),
        (
            "contact",
            r"(?<![\w.-])([\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++)",
        ),
        (
            "account",
            r"(?<![\w+])(?<!\d\.)(\d{4}(?:[ -]\d{4}){3}|\d{3}-\d\d-\d{4}|\d{8,19})(?!\w|\.\d)",
        ),
        ("account", r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        (
            "secret",
            rf"""(?i)(?:key|passw(?:or)?d|pwd|secret|token){_ASSIGNMENT}([^\s"',;]{{6,}}+)""",
        ),
        (
            "secret",
            r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])([A-Za-z0-9_-]{20,}+)",
        ),
        (
            "device",
            r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])",
        ),
        ("birthdate", r"\b(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"),
        ("birthdate", r"\b((?:\d\d? [A-Z][a-z]{2,8}|[A-Z][a-z]{2,8} \d\d?,) \d{4})\b"),
        ("address", rf"(?<![\w.-])(\d{{1,5}}(?: {_CAPITALISED}){{2,4}})"),
    )
]


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern, dropping any that fail validation.

    IP address octets must be at most 255, cards need 12 to 19 digits that pass the Luhn check, and phone numbers need
    9 to 15 digits.
    """
    spans = list(_find_emails(text))
    for line_bounds in _find_candidate_lines(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *line_bounds)
                if is_valid(match[0])
            )
    return spans


def find_candidate_spans(
    text: str, given_names: Collection[str], surnames: Collection[str] = ()
) -> list[Span]:
    """Return loose pattern matches for ``CLASSIFIED_KINDS``. They may overlap each other and the base spans."""
    spans = list(_names(text, given_names, surnames))
    for line_bounds in _find_candidate_lines(text):
        spans += (
            Span(kind, *match.span(1))
            for kind, pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text, *line_bounds)
        )
    return list(dict.fromkeys(spans))


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def is_card(value: str) -> bool:
    """Return whether ``value`` has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    weighted = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(number - 9 * (number > 9) for number in weighted) % 10 == 0
    )


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield e-mail spans by matching the domain and extending left, which avoids attempting a match at every word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())


def _names(
    text: str, given_names: Collection[str], surnames: Collection[str]
) -> Iterator[Span]:
    """Split each sequence of capitalised words into candidate names, excluding only honorifics and linking words.

    The spans never overlap, so accepting one cannot leave the start or end of another undetected.
    """
    for sequence in _NAME_SEQUENCE.finditer(text):
        after_honorific = False
        for is_separator, group in groupby(
            _NAME_WORD.finditer(text, *sequence.span()), _is_name_separator
        ):
            words = list(group)
            lowercase_words = [word[0].lower() for word in words]
            if not is_separator:
                for first, last in _split_names(
                    lowercase_words, after_honorific, given_names, surnames
                ):
                    yield Span("name", words[first].start(), words[last].end())
            after_honorific = lowercase_words[-1] in HONORIFICS


def _is_name_separator(word: re.Match) -> bool:
    """Return whether ``word`` separates names. At the end of a sequence, a word like Herr is treated as a surname."""
    return word[0].lower() in _NAME_SEPARATORS and word.end() < word.endpos


def _split_names(
    words: list[str],
    after_honorific: bool,
    given_names: Collection[str],
    surnames: Collection[str],
) -> Iterator[tuple[int, int]]:
    """Yield the indices of the first and last word of each candidate name.

    A name consists of any given names, up to two words that need not be in either list, and any surnames. A further
    given name starts a new name, unless it is the last word and the current name already has a given name or an
    honorific, in which case it may be the surname.
    """
    first = 0
    non_given_count = 0
    name_started = after_honorific
    for idx, word in enumerate(words):
        is_given = word in given_names
        ends_name = is_given and name_started and idx == len(words) - 1
        if not ends_name and (
            non_given_count > 0
            if is_given
            else non_given_count >= 2 and word not in surnames
        ):
            yield first, idx - 1
            first = idx
            non_given_count = 0
            name_started = False
        non_given_count = non_given_count + (not is_given)
        name_started = name_started or is_given
    yield first, len(words) - 1


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while trigger := _TRIGGER_CHAR.search(text, end):
        end = text.find("\n", trigger.start()) % (len(text) + 1)
        yield text.rfind("\n", 0, trigger.start()) + 1, end
