"""Matching of device, node, tag and version names.

Matching ignores case and trailing spaces, which vary between publishers. Accents and leading spaces are significant.
"""

from gaugeworks.functions.text import literal


def name_key(name: str) -> str:
    """Normalise a name for use as a comparison, grouping or join key."""
    return f"lower(rtrim({name}))"


def has_name(name: str, expected: str) -> str:
    """Check whether the expression ``name`` equals the Python string ``expected`` after normalisation."""
    return f"({name_key(name)} = {name_key(literal(expected))})"
