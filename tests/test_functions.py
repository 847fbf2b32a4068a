"""Tests for the money, key, date and text column functions."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from martsmith.functions import dates, keys, money, text
from tests.support import at, make_df


def evaluate_expression(expression, schema, *values):
    return make_df(schema, [values]).select(expression).collect()[0][0]


@pytest.mark.parametrize(
    ("quantity", "price", "discount", "expected"),
    [
        (1, "10.10", "15", "8.59"),
        (-1, "10.10", "15", "-8.59"),
        (3, "0.05", "50", "0.08"),
        (2, "10.00", "150", "-10.00"),
        (99_999_999, "99999999.99", "0.01", "9998999899010100.01"),
    ],
)
def test_line_amounts_are_exact_and_round_half_away_from_zero(
    quantity, price, discount, expected
):
    amount = money.round_to_cents(money.discounted_amount("q", "p", "d"))
    schema = "q int, p decimal(10,2), d decimal(5,2)"
    assert (
        str(
            evaluate_expression(
                amount, schema, quantity, Decimal(price), Decimal(discount)
            )
        )
        == expected
    )


def test_sum_amount_returns_zero_for_empty_input():
    assert (
        make_df("a decimal(10,2)", []).agg(money.sum_amount("a")).collect()[0][0] == 0
    )


@pytest.mark.parametrize("written", ["2024-01-01 00:00:00", "2024-03-10 02:30:00.25"])
def test_surrogate_key_hashes_timestamps_without_trailing_zeros(written):
    timestamp = at(written + ("0" if "." in written else ""))
    key = evaluate_expression(
        keys.surrogate_key("id", "t"), "id long, t timestamp_ntz", 7, timestamp
    )
    assert key == hashlib.md5(f"7|{written}".encode()).hexdigest()


def test_surrogate_key_is_null_when_any_input_is_null():
    assert (
        evaluate_expression(keys.surrogate_key("a", "b"), "a long, b long", 1, None)
        is None
    )


def test_row_hash_is_unique_for_distinct_value_pairs():
    values = [None, "", "-", "a", "1:a", "0:", "a-"]
    pairs_df = make_df("a string, b string", [(a, b) for a in values for b in values])
    assert (
        pairs_df.select(keys.row_hash("a", "b")).dropna().distinct().count()
        == len(values) ** 2
    )


def test_date_functions_ignore_session_time_zone_dst_gap():
    result_df = make_df("t timestamp_ntz", [(at("2024-03-10 02:30:00.250"),)]).select(
        dates.hour_start("t"),
        dates.date_key("t"),
        dates.month_start("t"),
        dates.seconds_between("t", dates.timestamp_ntz_literal(at("2024-03-10 03:30"))),
    )
    expected = (at("2024-03-10 02:00"), 20240310, date(2024, 3, 1), Decimal("3599.75"))
    assert tuple(result_df.collect()[0]) == expected


def test_normalization_is_locale_independent_and_trims_only_spaces():
    assert (
        evaluate_expression(text.normalize_email("s"), "s string", " ÉI\t ") == "éi\t"
    )
    assert (
        evaluate_expression(text.normalize_stock_code("s"), "s string", " éi ") == "ÉI"
    )
