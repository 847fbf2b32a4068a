"""Tests for calendars, measures, normalization, masking, Data Vault and entity resolution."""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from martsmith.operators import matching, measures, vault
from martsmith.operators.calendar import build_calendar, date_spine, monthly_snapshot
from martsmith.operators.masking import MaskingPolicy
from martsmith.operators.normalize import build_bridge_table, snowflake
from tests.support import row_multiset, make_df

JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)


@pytest.mark.parametrize(
    "expected",
    [
        (date(2023, 1, 1), 20230101, 2023, 1, 1, "January", 52, 7, "Sunday", True),
        (date(2024, 2, 29), 20240229, 2024, 1, 2, "February", 9, 4, "Thursday", False),
        (date(2024, 12, 30), 20241230, 2024, 4, 12, "December", 1, 1, "Monday", False),
    ],
)
def test_calendar_attributes(spark, expected):
    assert row_multiset(
        build_calendar(date_spine(spark, expected[0], expected[0]))
    ) == row_multiset([expected])


def test_day_name_is_correct_for_date_skipped_by_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Apia"})
    skipped_date = date(2011, 12, 30)
    assert (
        build_calendar(date_spine(spark, skipped_date, skipped_date)).first().day_name
        == "Friday"
    )


def test_date_spine_returns_start_date_when_end_precedes_start(spark):
    assert row_multiset(
        date_spine(spark, date(2024, 5, 5), date(2024, 1, 1))
    ) == row_multiset([(date(2024, 5, 5),)])


def test_monthly_snapshot_carries_balances_through_inactive_months():
    activity = [
        (1, date(2020, 5, 5), 7),
        (1, date(2024, 2, 29), 3),
        (1, date(2024, 4, 1), 99),
    ]
    activity += [(2, date(2024, 3, 1), -1), (404, date(2024, 1, 1), 5)]
    snapshot_df = monthly_snapshot(
        make_df("k int", [(1,), (2,), (3,)]),
        make_df("k int, day date, flow int", activity),
        "k",
        at="day",
        flows=["flow"],
        balance_change=col("flow"),
        first_month=date(2024, 1, 1),
        last_month=date(2024, 3, 1),
    )
    rows = snapshot_df.orderBy("k", "month_start").collect()
    assert [row.flow for row in rows] == [0, 3, 0, 0, 0, -1, 0, 0, 0]
    assert [row.balance for row in rows] == [7, 10, 10, 0, 0, -1, 0, 0, 0]


def test_balance_is_additive_across_entities_but_not_time():
    account_rows = [(1, 4, 4), (1, 6, 6), (2, -3, 1), (2, 0, 6)]
    snapshot_df = make_df("month int, flow long, owed long", account_rows)
    totals_df = measures.roll_up_balance(
        snapshot_df, [], period="month", balance="owed", flows=["flow"]
    )
    assert row_multiset(totals_df) == row_multiset([(7, 7, 8.5)])


def test_deduplicate_to_grain_keeps_equal_amounts_from_different_orders():
    lines_df = make_df("order_id int, paid int", [(1, 50), (1, 50), (2, 50)])
    assert row_multiset(
        measures.deduplicate_to_grain(lines_df, "order_id", "paid").agg(F.sum("paid"))
    ) == row_multiset([(100,)])


def test_weighted_average_ignores_nulls_and_is_null_for_zero_weight():
    df = make_df(
        "g int, v int, w int", [(1, 10, 1), (1, 20, 3), (1, None, 9), (2, 5, 0)]
    )
    averages_df = df.groupBy("g").agg(measures.weighted_average("v", "w"))
    assert row_multiset(averages_df) == row_multiset([(1, 17.5), (2, None)])


def test_drill_across_does_not_fan_out():
    sales_df = make_df("k string, sold int", [("a", 1), ("a", 2), (None, 5)])
    returns_df = make_df(
        "k string, back decimal(3,1)", [("a", Decimal("0.5"))] * 2 + [("b", Decimal(4))]
    )
    expected = [("a", 3, 1), ("b", 0, 4), (None, 5, 0)]
    assert row_multiset(
        measures.drill_across([sales_df, returns_df], ["k"])
    ) == row_multiset(expected)


def test_joining_snowflaked_dimension_restores_original():
    records = [
        (1, "a|b", "c"),
        (2, "a", "b|c"),
        (3, "a", None),
        (4, "a", ""),
        (5, "a", ""),
    ]
    dim_df, outrigger_df = snowflake(
        make_df("id int, x string, y string", records), ["x", "y"], "key"
    )
    assert (dim_df.columns, outrigger_df.count()) == (["id", "key"], 4)
    assert row_multiset(dim_df.join(outrigger_df, "key").drop("key")) == row_multiset(
        records
    )


def test_bridge_table_drops_empty_entries_and_preserves_positions():
    carts_df = make_df("id int, cart string", [(1, " a ,, ,a,"), (2, None)])
    bridge_df = build_bridge_table(carts_df, "id", {"cart": split("cart", ",")}, "sku")
    assert row_multiset(bridge_df) == row_multiset(
        [(1, "cart", 1, "a"), (1, "cart", 4, "a")]
    )


def test_masking_hashes_case_insensitively_and_rejects_missing_columns():
    # The names, emails and salt are synthetic test data.
    people_df = make_df(
        "name string, email string", [("Ida", "IDÉ@x.test"), ("Ida", "idé@x.test")]
    )
    masked_df = MaskingPolicy(hashed=["email"], dropped=["name"]).apply(
        people_df, "pepper"
    )
    assert masked_df.columns == ["email_hash"]
    assert row_multiset(masked_df) == row_multiset(
        [(hashlib.sha256("pepper|idé@x.test".encode()).hexdigest(),)] * 2
    )
    with pytest.raises(ValueError, match="surname"):
        MaskingPolicy(dropped=["surname"]).apply(people_df, "pepper")


def test_hub_is_insert_only_and_keeps_first_occurrence(table):
    def make_source(*records):
        return make_df("id int, load_ts timestamp_ntz", records)

    vault.load_hub(
        table,
        {"z": make_source((1, FEB), (2, FEB)), "a": make_source((1, FEB), (2, JAN))},
        "id",
    )
    for _ in range(2):
        vault.load_hub(
            table, {"late": make_source((1, JAN), (3, FEB), (None, FEB))}, "id"
        )
    expected = [(1, FEB, "z"), (2, JAN, "a"), (3, FEB, "late")]
    assert row_multiset(table.read().drop("hub_key")) == row_multiset(expected)


def test_link_is_insert_only(table):
    for records in ([(1, 2, FEB)], [(1, 2, JAN), (1, 3, JAN), (1, None, JAN)]):
        df = make_df("a int, b int, load_ts timestamp_ntz", records)
        vault.load_link(table, {"source": df}, ["a", "b"], {"b": "b_hub_key"})
    assert row_multiset(table.read().select("a", "load_ts")) == row_multiset(
        [(1, FEB), (1, JAN)]
    )


def test_group_linked_keys_handles_long_chain_and_hot_identifier(monkeypatch):
    rng = random.Random(4)
    ids = rng.sample(range(-500, 5000), 905)
    groups = [ids[:600], ids[600:900], ids[900:903], ids[903:904], ids[904:]]
    chain, clique, triangle, singleton, null_only = groups
    edges = [
        (key, f"chain{i + step}") for i, key in enumerate(chain) for step in (0, 1)
    ]
    edges += [(key, "crowd") for key in clique] * 2
    edges += [
        (key, f"side{(i + n) % 3}") for i, key in enumerate(triangle) for n in (0, 1)
    ]
    edges += [(singleton[0], "own"), (singleton[0], None), (null_only[0], None)]

    write_calls, original_write = [], matching.written
    monkeypatch.setattr(
        matching,
        "written",
        lambda *args: write_calls.append(1) or original_write(*args),
    )
    result = matching.group_linked_keys(
        make_df("id int, login string", edges), "id", "login"
    )
    assert row_multiset(result) == row_multiset(
        [(key, min(group), len(group)) for group in groups for key in group]
    )
    assert len(write_calls) < 16
