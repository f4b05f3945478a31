"""Reading kick-off times written like ``07 Jun 1938 - 15:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, rlike, substring, try_to_date, when

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_MONTH = "|".join([*MONTHS, *(month[:3] for month in MONTHS)])
_YEAR_FROM_1900 = "(?:19|[2-9][0-9])[0-9]{2}"
_KICKOFF = (
    rf"\A[0-9]{{2}} (?:{_MONTH}) {_YEAR_FROM_1900} - (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def kickoff_date(text: Column | str) -> Column:
    """Parse the kick-off date. Return null if the string is malformed or the date is invalid."""
    day_and_month = substring(text, 1, 6)
    year = substring(text, -12, 4)
    parsed_date = try_to_date(concat_ws(" ", day_and_month, year), "dd MMM yyyy")
    return when(rlike(text, lit(_KICKOFF)), parsed_date)


def kickoff_hour(text: Column | str) -> Column:
    """Extract the hour of day. Only meaningful where :func:`kickoff_date` is not null."""
    return substring(text, -5, 2).try_cast("long")
