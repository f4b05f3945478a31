import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from matchmart.functions import csv_text, kickoff, numbers, text
from tests.support import make_df_from_columns

CASES = {
    numbers.to_integer: {
        " 12 ": 12,
        "12x": 12,
        "12.7": 12,
        "2e1": 2,
        "+1": 1,
        "-3": -3,
        "-": 0,
        "abc": 0,
        "": 0,
        "\t5": 0,
        "5\n6": 5,
        "٣": 0,
        "0" * 40 + "17": 17,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        None: None,
    },
    numbers.to_double: {
        "1.5e3x": 1500.0,
        "12,500": 12.0,
        ".5": 0.5,
        "7.": 7.0,
        "1e": 1.0,
        "1e999": math.inf,
        "NaN": 0.0,
        "Infinity": 0.0,
        "": 0.0,
        None: None,
    },
    text.blank_to_null: {
        " a ": "a",
        "  ": None,
        "\t": "\t",
        "\u00a0": "\u00a0",
        None: None,
    },
    text.ascii_lower: {"CÔTE": "cÔte", "A\U0001f3c6": "a\U0001f3c6"},
    text.fold_spelling: {" ŽITÖ  Ñá\t": "zito na", "Co\u0302te": "cote"},
    text.official_name: {
        "A (B) (C)": "A",
        "(B)": "",
        " A  B( C": "A  B",
        "A": "",
        None: None,
    },
    text.official_country: {"A (B) (C)": "B C", "(B)": "B", "A ( B": "B", "A) ()": ""},
    kickoff.kickoff_date: {
        "07 Jun 1938 - 15:00": date(1938, 6, 7),
        "29 February 2000 - 23:59": date(2000, 2, 29),
        "29 Feb 1900 - 10:00": None,
        "07 Jun 1899 - 15:00": None,
        "07 jun 1938 - 15:00": None,
        "07 Jun 1938 - 15:60": None,
        "07 Jun 1938": None,
    },
    csv_text.field_count: {
        "": 1,
        ",,": 3,
        '"a,b",c': 2,
        '"a"",""b",""': 2,
        'a,"' + 'long ""note"", ' * 20_000 + '"': 2,
        'a,"b': None,
        'a,"b""': None,
        'a"b",c': 2,
        '"a"b,c': 2,
        'a"b,c",d': 3,
        'a"b,"c': None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    input_df = make_df_from_columns(spark, given=CASES[function])
    assert (
        dict(input_df.select("given", function("given")).collect()) == CASES[function]
    )


@pytest.mark.parametrize(
    "value, places, expected",
    [
        (2.5, 0, 3.0),
        (-2.5, 0, -3.0),
        (0.125, 2, 0.13),
        (201 / 200, 2, 1.0),
        (28.75, 1, 28.8),
    ],
)
def test_rounds_half_away_from_zero(spark, value, places, expected):
    rounded = numbers.round_half_away(lit(value), places)
    assert spark.range(1).select(rounded).first()[0] == expected
