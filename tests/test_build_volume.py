"""Tests that a build's large shuffles use compact rows and still produce exact results."""

import pytest

from martsmith.functions.keys import surrogate_key
from martsmith.operators.extracts import Extracts
from martsmith.operators.snapshots import CheckStrategy, Snapshot
from martsmith.plans.models import FACT_COLUMNS
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.quality.checks import relationships, run_checks
from martsmith.scratch import written
from tests.support import at, row_multiset, measure_shuffle_bytes, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

TRACKED_COLUMNS = ("city", "email")
SNAPSHOT = Snapshot("id", TRACKED_COLUMNS, CheckStrategy(TRACKED_COLUMNS))


def test_snapshot_shuffles_tracked_columns_once(spark):
    source_df = spark.range(5000).selectExpr(
        "id", "hex(hash(id)) city", "hex(xxhash64(id)) email"
    )
    extract_df = Extracts.single(written(source_df, "source"), RUN_TIME).rows
    single_shuffle_df = extract_df.selectExpr(
        "*", "extracted_at valid_from"
    ).repartition("id")
    assert measure_shuffle_bytes(
        SNAPSHOT.versions(extract_df)
    ) < 1.1 * measure_shuffle_bytes(single_shuffle_df)


def test_snapshot_creates_version_for_initial_null_row_and_each_change():
    days = [at(f"2025-01-0{day}") for day in range(1, 7)]
    tracked_values = [
        (None, None),
        (None, None),
        ("a", None),
        (None, "a"),
        (None, "a"),
        (None, ""),
    ]
    extracts_df = make_df(
        "id int, city string, email string, extracted_at timestamp_ntz",
        [(1, *values, day) for values, day in zip(tracked_values, days, strict=True)],
    )
    valid_from_df = SNAPSHOT.versions(extracts_df).select("valid_from")
    assert row_multiset(valid_from_df) == row_multiset(
        (days[index],) for index in (0, 2, 3, 5)
    )


def test_narrow_fact_column_order_shuffles_fewer_bytes_than_stored_order(
    spark, small_shop
):
    shop = Shop(spark, small_shop)
    lines_df = written(shop.narrow_fact(shop.customer_versions()), "lines")
    stored_columns = [name for name in FACT_COLUMNS if name in lines_df.columns]
    stored_order_df = lines_df.select(
        *stored_columns, *lines_df.drop(*stored_columns).columns
    )
    assert measure_shuffle_bytes(lines_df.repartition(1)) < 0.9 * measure_shuffle_bytes(
        stored_order_df.repartition(1)
    )


def test_foreign_key_check_shuffles_hashed_keys_in_fewer_bytes_than_hex_strings(spark):
    keys_df = spark.range(20_000).withColumn("key", surrogate_key("id"))
    tables = {"child": keys_df, "parent": keys_df.where("id NOT IN (63, 5000)")}
    orphans_df = (
        relationships("child", "key", "parent").tally(tables.get).select("failures")
    )
    assert measure_shuffle_bytes(orphans_df) < 2 * 20_000 * 28
    assert row_multiset(orphans_df) == row_multiset([(1,), (1,)])


def test_foreign_key_check_is_exact_for_hash_like_strings(spark):
    # The keys and their corrupted variants are synthetic test data.
    key = "0a" + "41" * 15
    decoded_key = bytes.fromhex(key).decode()
    parent_keys = [key, "é", "z" * 32, None]
    orphan_keys = [
        key.upper(),
        key[1:],
        f"00{key}",
        f"{key}\n",
        decoded_key,
        f"\0{decoded_key}",
        "y" * 32,
        "",
    ]
    tables = {
        "child": make_df(
            "key string", [(value,) for value in (*parent_keys, *orphan_keys) * 2]
        ),
        "parent": make_df("key string", [(value,) for value in parent_keys * 2]),
    }
    report_df = run_checks(spark, tables.get, [relationships("child", "key", "parent")])
    assert report_df.first().failures == 2 * len(orphan_keys)
