"""Column expressions for parsing a comma-delimited CSV line, with quotes escaped by doubling.

``from_csv`` is too permissive for a lossless import. It accepts malformed quoting, drops a
leading NUL and truncates a line at U+FFFF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# Contents of a quoted field. Possessive quantifiers prevent a stack overflow on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# An opening quote is only recognised at the start of a field. Elsewhere it is a literal character.
_QUOTED = rf'"(?<![^,]"){_QUOTED_TEXT}"'


def field_count(line: Column | str) -> Column:
    """Return the number of fields, or null if a quote is unclosed."""
    masked_line = regexp_replace(line, _QUOTED, "_")
    return when(
        ~(masked_line.startswith('"') | masked_line.contains(',"')),
        size(split(masked_line, ",")),
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"(.*)', n) for n in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of unquoted fields. Requires a non-null :func:`field_count`."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"((?:{_QUOTED})?[^,]*+),"))
    has_quotes = contains(line, lit('"'))
    return when(has_quotes, transform(fields, _unquote)).otherwise(split(line, ","))
