"""Aggregations on large tables distribute their keys across all shuffle partitions."""

from pyspark.sql.functions import spark_partition_id

from martsmith.operators.sizing import spread
from martsmith.quality import checks
from tests.support import row_multiset


def count_nonempty_tasks(df):
    """Return the number of tasks that produced at least one row of ``df``."""
    return len({row[0] for row in df.select(spark_partition_id()).collect()})


def test_small_table_is_not_repartitioned(spark):
    df = spark.range(10)
    assert spread(df, "id") is df


def test_key_checks_use_every_shuffle_partition(spark, as_if_large):
    child_df = spark.range(2000).selectExpr("nullif(id div 2, 0) AS id")
    get_table = {"child": child_df, "parent": spark.range(500)}.get
    key_checks = [
        checks.unique("child", "id"),
        checks.relationships("child", "id", "parent"),
    ]
    assert [count_nonempty_tasks(check.tally(get_table)) for check in key_checks] == [
        8,
        8,
    ]
    report_df = checks.run_checks(spark, get_table, key_checks).select(
        "check_name", "failures"
    )
    assert row_multiset(report_df) == row_multiset(
        [("unique", 999), ("relationships", 1000)]
    )
