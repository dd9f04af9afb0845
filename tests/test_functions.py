from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import session_settings
from voltlake.functions.geo import parse_wkt_point
from voltlake.functions.json_text import (
    canonical_json,
    object_fields,
    parse_strict_json,
    string_array,
)
from voltlake.functions.numbers import at_least_one, parse_integer, ratio
from voltlake.functions.text import title_case
from voltlake.functions.times import count_second_boundaries, start_of_hour, timestamp
from voltlake.sources.tables import create_literal_table


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_literal_table(spark, [{"text": text} for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_title_case_capitalizes_after_space_and_punctuation(spark):
    cases = {
        " SEDRO-woolley ": "Sedro-Woolley",
        "coeur d'ALENE": "Coeur D'alene",
        "mt.élan (east)": "Mt.Élan (East)",
        "a-  b--c-": "A-  B--C-",
        "\tab cd": "\tAb cd",
        "29TH ave": "29th Ave",
        "": "",
        None: None,
    }
    assert apply_to_texts(spark, title_case, cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_requires_plain_decimals_and_rounds_half_away_from_zero(
    spark, ansi
):
    cases = {
        " 12 ": 12,
        "12.5": 13,
        "-12.5": -13,
        "+007.49": 7,
        str(2**63 - 1): 2**63 - 1,
        "0" * 50 + "1": 1,
    }
    cases |= dict.fromkeys(
        [
            "",
            "n/a",
            "\t12",
            "12\n",
            "1e3",
            ".5",
            "5.",
            "1,000",
            str(2**63),
            "9" * 50,
            None,
        ]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_texts(spark, parse_integer, cases) == cases


@pytest.mark.parametrize(
    ("numerator", "denominator", "ties_to_even", "expected"),
    [
        (201, 200, False, 1.01),
        (-201, 200, False, -1.01),
        (201, 200, True, 1.0),
        (2, 3, True, 0.67),
        (1, 0, False, None),
    ],
)
def test_ratio_rounds_exact_ties(spark, numerator, denominator, ties_to_even, expected):
    assert (
        value(spark, ratio(F.lit(numerator), F.lit(denominator), 2, ties_to_even))
        == expected
    )


def test_at_least_one_clamps_values_and_preserves_null(spark):
    assert [
        value(spark, at_least_one(F.lit(n).cast("int"))) for n in (None, -2, 0, 5)
    ] == [None, 1, 1, 5]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (
            datetime(2026, 1, 1, 0, 0, 0, 900_000),
            datetime(2026, 1, 1, 0, 0, 1, 100_000),
            1,
        ),
        (datetime(2026, 1, 1, 0, 0, 5), datetime(2026, 1, 1, 0, 0, 2, 900_000), -3),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(1970, 1, 1, 0, 0, 0, 500_000),
            1,
        ),
        (datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 4), 3 * 3600),
    ],
)
def test_durations_count_second_boundaries(spark, start, end, expected):
    assert (
        value(spark, count_second_boundaries(timestamp(start), timestamp(end)))
        == expected
    )


def test_start_of_hour_ignores_session_timezone_dst(spark):
    assert value(spark, start_of_hour(timestamp(DST_GAP_TIMESTAMP))) == datetime(
        2026, 3, 8, 2
    )


def test_canonical_json_requires_exactly_one_value(spark):
    # The malformed JSON strings are synthetic test data.
    cases = {' { "b":"\\u00e9", "a": [1, null] }\n': '{"a":[1,null],"b":"é"}'}
    cases |= dict.fromkeys(["", "[1] x", "[1]]", "[1],[2]", "[1", "{'a':1}", None])
    assert apply_to_texts(spark, canonical_json, cases) == cases


def test_string_array_accepts_only_strings_and_nulls(spark):
    cases = {'["a", null]': ["a", None], "[]": [], "[null]": [None]}
    cases |= dict.fromkeys(['["a", 1]', '[["a"]]', '"a"', "{}", "null"])
    assert (
        apply_to_texts(spark, lambda text: string_array(parse_strict_json(text)), cases)
        == cases
    )


def test_object_fields_preserves_nulls_and_numeric_precision(spark):
    cases = {
        '{"a": null, "b": 0.12345649999999999999}': {
            "a": None,
            "b": "0.12345649999999999999",
        },
        "[]": None,
    }
    assert apply_to_texts(spark, object_fields, cases) == cases


def test_parse_wkt_point_requires_exact_format(spark):
    cases = {"POINT (-122.5 47)": -122.5}
    cases |= dict.fromkeys(
        ["POINT EMPTY", "POINT(1 2)", "POINT (1 2) ", "POINT (1e1 2)"]
    )
    assert (
        apply_to_texts(spark, lambda text: parse_wkt_point(text)["longitude"], cases)
        == cases
    )
