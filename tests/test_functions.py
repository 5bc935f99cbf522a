"""Tests for column expressions, using hand-picked synthetic values, some deliberately malformed."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, lower

from tillhouse.functions import parsing, text, times
from tillhouse.functions.distance import great_circle_km


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Return a helper that applies a column function and maps each input value to its result."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(column_fn, values):
        df = spark.range(1).select(explode(lit(list(values))).alias("value"))
        return dict(df.select("value", column_fn("value")).collect())

    return apply


def test_read_time_parses_only_valid_timestamps_in_exact_format(evaluate):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid_inputs = [
        *("2023-02-29 00:00:00", "2023-01-01 24:00:00", "2023-01-01 10:00:60"),
        "0000-01-01 00:00:00",
        *(
            "2023-01-01",
            "2023-01-01T10:00:00",
            "2023-1-1 10:00:00",
            "01/02/2023 10:00",
            "",
        ),
        *(
            " 2023-01-01 10:00:00",
            "2023-01-01 10:00:00\n",
            "2023-01-01 10:00:00.5",
            None,
        ),
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(parsing.read_time, expected) == expected


def test_read_money_parses_to_nearest_finite_float32(evaluate):
    valid_cases = {
        "58.9": float(np.float32(58.9)),
        " -2.5\t": -2.5,
        "1.2e2": 120,
        ".5": 0.5,
        "+9.": 9,
    }
    invalid_inputs = [
        "12,50",
        "$ 1",
        "1d",
        "0x10",
        "1_0",
        "NaN",
        "Infinity",
        "1e39",
        "-1e39",
        ".",
        "",
    ]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "\xa01", "١٢"])
    assert evaluate(parsing.read_money, expected) == expected


def test_cents_rounds_half_away_from_zero(evaluate):
    expected = {
        "0.125": 13,
        "-0.125": -13,
        "58.9": 5890,
        "0.004": 0,
        "1e30": None,
        "x": None,
    }
    assert (
        evaluate(lambda column: parsing.cents(parsing.read_money(column)), expected)
        == expected
    )


def test_read_score_parses_integers_without_validating_score_range(evaluate):
    expected = {
        " 4 ": 4,
        "99": 99,
        "-1": -1,
        "4.0": None,
        "five": None,
        "2147483648": None,
    }
    assert evaluate(parsing.read_score, expected) == expected


def test_blank_to_null_converts_blanks_without_trimming_other_text(evaluate):
    expected = {"": None, "\t": None, " \xa0 \n": None, " a ": " a ", "​": "​"}
    assert evaluate(parsing.blank_to_null, expected) == expected


def test_parse_entered_number_trims_unicode_whitespace(evaluate):
    bigint_cases = {"\xa0007\t": 7, "+3": 3, "2.5": None, "1e3": None, "9" * 23: None}
    double_cases = {" 2.5 ": 2.5, "1e3": 1000, "1e999": None, "1 2": None, "inf": None}
    assert (
        evaluate(
            lambda column: parsing.parse_entered_number(column, "bigint"), bigint_cases
        )
        == bigint_cases
    )
    assert (
        evaluate(
            lambda column: parsing.parse_entered_number(column, "double"), double_cases
        )
        == double_cases
    )


def test_city_and_state_normalisation_trims_only_spaces_and_preserves_accents(evaluate):
    assert evaluate(text.tidy_city, [" SÃO Tomé\t "]) == {" SÃO Tomé\t ": "são tomé\t"}
    assert evaluate(text.tidy_state, [" sp "]) == {" sp ": "SP"}


def test_city_key_ignores_case_accents_and_punctuation(evaluate):
    spellings = ["São Tomé", "SÃO-TOMÉ", "\t sao   tome. "]
    expected = dict.fromkeys(spellings, "sao tome") | {
        "--": "",
        "Km 12": "km 12",
        None: None,
    }
    assert evaluate(text.city_key, expected) == expected


def test_words_extracts_alphabetic_tokens(evaluate):
    message = "Não,2x BOM😀ok"
    assert evaluate(text.words, [message]) == {message: ["Não", "x", "BOM", "ok"]}
    lowercase_tokens = evaluate(lambda column: text.words(lower(column)), [message])
    assert lowercase_tokens == {message: ["não", "x", "bom", "ok"]}


@pytest.mark.parametrize(
    ("delivered", "expected"),
    [
        ("2023-01-02 00:01:00", (1, 4, False)),
        ("2023-01-05 00:00:00", (4, 4, False)),
        ("2023-01-05 09:15:00", (4, 4, True)),
        ("2022-12-31 00:00:00", (-1, 4, False)),
        (None, (None, 4, None)),
    ],
)
def test_delivery_days_use_dates_and_late_flag_uses_timestamps(
    spark, delivered, expected
):
    timestamps = {
        times.PURCHASED_AT: "2023-01-01 23:59:00",
        times.ESTIMATED_DELIVERY: "2023-01-05 00:00:00",
        times.DELIVERED_AT: delivered,
    }
    order_df = spark.range(1).withColumns(
        {name: times.timestamp_literal(ts) for name, ts in timestamps.items()}
    )
    assert (
        tuple(order_df.select(*times.delivery_measures().values()).first()) == expected
    )


def test_great_circle_distances(spark):
    coordinate_pairs = [
        (10, 20, 10, 20),
        (0, 179.5, 0, -179.5),
        (30, 10, -30, -170),
        (None, 0, 0, 0),
    ]
    distances = [
        great_circle_km(*(lit(x).cast("double") for x in pair))
        for pair in coordinate_pairs
    ]
    same_point_km, one_degree_km, antipodal_km, null_input_km = (
        spark.range(1).select(*distances).first()
    )
    assert (same_point_km, null_input_km) == (0, None)
    assert one_degree_km == pytest.approx(6371 * math.pi / 180)
    assert antipodal_km == pytest.approx(6371 * math.pi)
