"""String expressions. Trimming removes only U+0020 and preserves tabs and non-breaking spaces."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    instr,
    left,
    lit,
    lower,
    regexp_replace,
    substr,
    translate,
    trim,
    when,
)

# Maps accented Latin letters to their ASCII base letters using NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def is_filled(text: Column | str) -> Column:
    """Check whether the text is non-blank. Null input returns null, which filters treat as false."""
    return trim(text) != ""


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_spelling(text: Column | str) -> Column:
    """Normalise a name by lowercasing, stripping accents, and collapsing and trimming whitespace."""
    unaccented = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return trim(
        regexp_replace(regexp_replace(unaccented, r"\p{M}+", ""), r"[\s\p{Z}]+", " ")
    )


def has_official_format(value: Column | str) -> Column:
    """Check for the ``NAME (COUNTRY)`` format, testing only for an opening parenthesis."""
    return contains(value, lit("("))


def official_name(value: Column | str) -> Column:
    """Extract the trimmed text before the first ``(``, or an empty string if there is no ``(``."""
    return trim(left(value, instr(value, "(") - 1))


def official_country(value: Column | str) -> Column:
    """Extract the trimmed text from the first ``(`` onwards, with all parentheses removed."""
    return trim(translate(substr(value, instr(value, "(")), "()", ""))
