"""Edge-case tests for column expressions."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col
from pytest import approx

from duewatch.functions import dates, json_text, labels, probability, statistics, values


@pytest.fixture
def apply(spark):
    def evaluate(expression: Column, data_type: str, *inputs) -> list:
        df = spark.createDataFrame([[value] for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_parse_date_accepts_only_day_first_and_iso_formats(apply):
    valid = ("01-06-2016", "1/6/2016", " 2016-06-01 ")
    invalid = (
        "31-06-2016",
        "1-6/2016",
        "2016-6-1",
        "01-06-16",
        "2016-06-01 10:00",
        "",
        None,
    )
    assert (
        apply(dates.parse_date("x"), "string", *valid, *invalid)
        == [date(2016, 6, 1)] * 3 + [None] * 7
    )


def test_calendar_labels(apply):
    days = [date(2016, 7, day) for day in (7, 8, 23, 24)]
    assert apply(dates.month_position("x"), "date", *days) == [
        "days_01_07",
        "days_08_15",
        "days_16_23",
        "days_24_end",
    ]
    assert apply(dates.week_start("x"), "date", *days[2:]) == [date(2016, 7, 18)] * 2
    assert apply(dates.month_label("x"), "date", days[0], None) == ["2016-07", None]


def test_number_parsing_is_strict(apply):
    inputs = (" 1.5 ", "-2e3", ".5", "NaN", "inf", "1d", "1,5", "", None)
    assert apply(values.parse_number(col("x")), "string", *inputs) == [
        1.5,
        -2000,
        0.5,
        *[None] * 6,
    ]
    assert apply(
        values.parse_integer(col("x")), "string", "+1", "1.0", "99999999999"
    ) == [1, None, None]


def test_is_fractional_ignores_floating_point_error(apply):
    actual = apply(
        values.is_fractional(values.number("x")),
        "double",
        0.0,
        1.0,
        2.5,
        math.nan,
        3.0000000000001,
    )
    assert actual == [False, False, True, None, False]


def test_probability_transforms_preserve_nulls(apply):
    round_trip = probability.sigmoid(probability.logit("x"))
    assert apply(round_trip, "double", 0.0, 0.25, 1.0, None) == [
        approx(1e-6),
        approx(0.25),
        approx(1 - 1e-6),
        None,
    ]


def test_seeded_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    draws = np.array(
        spark.range(20_000)
        .select(*[probability.seeded_uniform(seed, "id") for seed in (1, 2)])
        .collect()
    )
    assert np.histogram(draws, 10, (0, 1))[0] == approx(4_000, rel=0.06)
    assert abs(np.corrcoef(draws.T)[0, 1]) < 0.03


def test_special_functions(apply):
    harmonic = [sum(1 / k for k in range(1, n)) - np.euler_gamma for n in (1, 2, 500)]
    assert apply(statistics.digamma("x"), "long", 1, 2, 500) == approx(
        harmonic, abs=1e-10
    )
    tails = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 200))
        for x in (0.3, 0.99, 1.36)
    ]
    assert apply(
        statistics.kolmogorov_tail("x"), "double", 0.0, 0.3, 0.99, 1.36, 9.0
    ) == approx([1, *tails, 0])


def test_object_keys_requires_single_valid_json_object(apply):
    invalid = (
        '{"a": 1} {"b": 2}',
        '{"a": 1},{"b": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a": NaN}',
        '{"a": 1',
    )
    invalid += ("null", "", None)
    actual = apply(
        json_text.object_keys(col("x")),
        "string",
        ' {"a": {"b": 1},\n"c": null} ',
        "{}",
        *invalid,
    )
    assert actual == [["a", "c"], [], *[None] * len(invalid)]


def test_json_numbers_are_distinguished_from_numeric_strings(apply):
    field = json_text.extract_fields(json_text.prefix_strings(col("x")), "a")["a"]
    payloads = (
        '{"a": 7}',
        '{"a": "7"}',
        '{"a": 1, "a": 2e1}',
        '{"a": [7]}',
        '{"a": true}',
        '{"b": "\\"", "a": 3}',
    )
    assert apply(json_text.as_number(field), "string", *payloads) == [
        7,
        None,
        20,
        None,
        None,
        3,
    ]


def test_display_names_fall_back_to_title_case(apply):
    actual = apply(
        labels.display_name("x", {"aon": "Tenure"}), "string", "aon", "top_up_count"
    )
    assert actual == ["Tenure", "Top Up Count"]
