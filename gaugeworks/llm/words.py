"""Normalisation of text in any script to lower-case words."""

import unicodedata
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

_CHARACTERS_AT_ONCE = 1 << 18


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalise_texts(texts: Sequence[str], categories: str) -> list[str]:
    """Lower-case texts and replace each character outside the Unicode ``categories`` (e.g. L for letters) with a space.

    Only the distinct characters in each chunk are classified; the text is then translated through a lookup table.
    """

    def normalise_character(character: str) -> int:
        return ord(
            character.lower()[0]
            if unicodedata.category(character)[0] in categories
            else " "
        )

    joined, chunks = "".join(texts), []
    for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
        code_points = to_code_points(
            joined[start : start + _CHARACTERS_AT_ONCE]
        ).astype(np.intp)
        lookup = np.bincount(code_points).astype("<u4")
        present = np.flatnonzero(lookup)
        lookup[present] = [
            normalise_character(chr(code_point)) for code_point in present.tolist()
        ]
        chunks.append(lookup[code_points].tobytes().decode("utf-32-le"))
    joined = "".join(chunks)
    return [
        joined[start:end]
        for start, end in pairwise(accumulate(map(len, texts), initial=0))
    ]
