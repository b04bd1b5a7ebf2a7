"""Unit tests for the scalar column functions."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from moundmart.functions import times
from moundmart.functions.keys import hash_email, surrogate_key
from moundmart.functions.names import normalize_name
from moundmart.functions.numbers import build_int_cast_sql
from moundmart.functions.quoting import identifier, quote_literal
from moundmart.functions.results import count_bases, classify_outcome
from tests.comparing import md5, sha256
from tests.odd_rows import INF, NAN, EDGE_CASE_DAYS, EDGE_CASE_TIMES
from tests.samples import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on `value` maps each input to its expected output."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        df = make_df(
            spark, f"value {data_type}", [(value,) for value in cases]
        ).coalesce(1)
        assert (
            dict(zip(cases, (row[0] for row in df.select(expression).collect())))
            == cases
        )

    return assert_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_cast_truncates_toward_zero_and_never_raises(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {"3": 3, "3.0": 3, " -2.9 ": -2, "+.5": 0, "7.": 7, "1.2e2": 120}
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "1d",
        "0x10",
        "１２",
        "3\n",
        "1 2",
        "2147483648",
        "1e999",
    ]
    check(
        F.expr(build_int_cast_sql("value", StringType())),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    double_cases = {
        2.9: 2,
        -0.5: 0,
        2**31 - 0.5: 2**31 - 1,
        2.0**31: None,
        NAN: None,
        INF: None,
    }
    check(F.expr(build_int_cast_sql("value", DoubleType())), double_cases, "double")


def test_date_parsing_requires_valid_date_in_exact_format(check):
    check(
        times.parse_date("value"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(EDGE_CASE_DAYS),
    )
    check(times.day_key("value"), {"2024-07-08": 20240708, "2024/07/08": None})


def test_save_times_ignore_session_time_zone(check):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 50_000)
    iso_string = "2024-03-10T02:30:00.050Z"
    check(
        times.parse_save_time("value"),
        {iso_string: new_york_dst_gap} | dict.fromkeys(EDGE_CASE_TIMES),
    )
    format_cases = {
        new_york_dst_gap: iso_string,
        datetime(2024, 1, 1): "2024-01-01T00:00:00.000Z",
    }
    check(times.format_save_time(F.col("value")), format_cases, "timestamp_ntz")
    floor_cases = {new_york_dst_gap: datetime(2024, 3, 10, 2)}
    check(times.floor_to_interval("value", 60), floor_cases, "timestamp_ntz")


def test_hour_labels_round_trip(check):
    labels = {
        datetime(2024, 3, 10): "20240310_00",
        datetime(2024, 3, 10, 2, 30): "20240310_023",
    }
    check(times.format_hour_label("value"), labels, "timestamp_ntz")
    hours = {label: hour for hour, label in labels.items()}
    check(times.parse_hour_label(F.col("value")), hours | {None: None})
    assert {hour: times.datetime_to_hour_label(hour) for hour in labels} == labels


def test_email_is_hashed_without_normalization(check):
    # The email addresses are synthetic.
    hashes = {
        email: sha256(email) for email in ("a@example.invalid", " Ä@example.invalid")
    }
    check(hash_email(F.col("value")), hashes | {"": "", None: ""})


def test_surrogate_keys_skip_nulls(spark):
    df = make_df(
        spark, "a string, b string, c string", [("x", None, "y"), ("x", "", "y")]
    )
    keys = [key for (key,) in df.select(surrogate_key("a", "b", "c")).collect()]
    assert keys == [md5("x||y"), md5("x||||y")]


def test_normalizes_name_width_case_and_whitespace_but_preserves_accents(check):
    names = {"Ｐａｔ　Ｌee": "patlee", "ｶｲ ｿﾗ": "カイソラ", "Pát": "pát", " \t": ""}
    check(normalize_name("value"), names | {None: None})


def test_maps_result_codes_to_outcomes_and_bases(check):
    check(
        classify_outcome("value"),
        {"sacFly": "sacrifice", "FlyOut": "open", None: "open"},
    )
    check(count_bases("value"), {"oneBaseHit": 1, "fourBaseHit": 4, "flyOut": 0})


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    special_text = "it's a `name`, \\ too"
    row = spark.sql(
        f"SELECT {quote_literal(special_text)} AS {identifier(special_text)}"
    ).first()
    assert row.asDict() == {special_text: special_text}
