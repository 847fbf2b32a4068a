"""Lookup joins preserve join semantics and allow Spark to split skewed partitions."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from martsmith.operators.joins import flag_outcome_within, lookup_join
from martsmith.plans.shop import Shop
from martsmith.plans.web import build_page_view_facts
from martsmith.scratch import written
from tests.support import row_multiset, make_df, get_physical_plan

# Simulate large tables with a few hundred kilobytes: disable broadcasts and lower skew thresholds.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_including_null_keys(how):
    df = make_df("k int, a int", [(1, 1), (1, 2), (0, 3), (None, 4), (9, 5)])
    lookup_df = make_df("k int, b int", [(1, 10), (0, 20), (None, 30)])
    assert row_multiset(lookup_join(df, lookup_df, "k", how)) == row_multiset(
        df.join(lookup_df, "k", how)
    )


@pytest.fixture
def hot_rows(spark, settings):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    settings(LARGE_TABLE_SETTINGS)
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) k", "hash(id) v"
    )


def has_skew_join(joined_df):
    result = joined_df.agg(F.max("v"), F.sum("count"))
    result.collect()
    return "skew=true" in get_physical_plan(result)


def test_skew_optimization_applies_to_lookup_join_but_not_plain_join(hot_rows):
    counts_df = hot_rows.groupBy("k").count()
    assert has_skew_join(lookup_join(hot_rows, counts_df, "k"))
    assert not has_skew_join(hot_rows.join(counts_df, "k", "left"))


def test_skew_is_detected_with_thousands_of_shuffle_partitions(hot_rows, settings):
    settings({"spark.sql.shuffle.partitions": 2500})
    assert has_skew_join(lookup_join(hot_rows, hot_rows.groupBy("k").count(), "k"))


def get_skew_join_keys(df):
    """Execute ``df`` and return the first key of each join where Spark split a skewed partition."""
    df.collect()
    return set(
        re.findall(r"Join\(skew=true\) \[(?:coalesce\()?(\w+)", get_physical_plan(df))
    )


def make_skewed_table(shop, table, hot_values):
    """Replicate a source table 40 times and set ``hot_values`` on a third of the rows."""
    df = shop.source(table).withColumn("copy", explode(sequence(lit(0), lit(39))))
    key = df.columns[0]
    df = df.withColumn(key, col(key) + col("copy") * 10**7).drop("copy")
    is_hot = col(key) % 3 == 0
    skewed_columns = {
        name: when(is_hot, value).otherwise(col(name))
        for name, value in hot_values.items()
    }
    return written(df.withColumns(skewed_columns).repartition(8), table)


def test_order_fact_uses_skew_joins_for_customer_and_product(
    spark, small_shop, settings
):
    shop = Shop(spark, small_shop)
    hot_keys = {"order_headers": {"customer_id": 1}, "order_items": {"product_id": 1}}
    overrides = {
        table: make_skewed_table(shop, table, values)
        for table, values in hot_keys.items()
    }
    settings(LARGE_TABLE_SETTINGS)
    fact_df = Shop(spark, small_shop, overrides=overrides).fact_orders()
    assert {"customer_id", "product_id"} <= get_skew_join_keys(
        fact_df.agg(F.max(F.hash("*")))
    )


def test_page_view_fact_uses_skew_joins_for_login_and_sku(spark, small_shop, settings):
    hot_keys = {"login_email": "made.up@shop.test", "sku": "A-1"}
    overrides = {
        "page_views": make_skewed_table(Shop(spark, small_shop), "page_views", hot_keys)
    }
    # Spark splits skewed partitions by map task output, so the page views need several map tasks.
    settings(
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    )
    fact_df = build_page_view_facts(Shop(spark, small_shop, overrides=overrides))
    assert {"login", "_code"} <= get_skew_join_keys(fact_df.agg(F.max(F.hash("*"))))


def test_flag_outcome_within_matches_brute_force():
    rng, within = random.Random(5), timedelta(days=7)

    def make_random_timestamp():
        offset = timedelta(
            days=rng.randrange(-60, 60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return datetime(1970, 1, 1) + offset

    events = [
        (rng.choice([1, 2, 3, None]), make_random_timestamp()) for _ in range(800)
    ]
    outcomes = [(rng.choice([1, 2, None]), make_random_timestamp()) for _ in range(30)]
    schema = "k int, t timestamp_ntz"
    result = flag_outcome_within(
        make_df(schema, events),
        make_df(schema, outcomes),
        ["k"],
        event_time="t",
        outcome_time="t",
        within=within,
        flag="followed",
    )
    expected = [
        (
            key,
            time,
            any(key and k == key and time <= t < time + within for k, t in outcomes),
        )
        for key, time in events
    ]
    assert row_multiset(result) == row_multiset(expected)
