"""Streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import pytest

from martsmith.jobs import JOBS
from martsmith.sources.pointer import ManifestStore
from martsmith.streaming.feeds import TriggerConfig
from martsmith.streaming.totals import RunningTotals
from tests import made_up_shop
from tests.support import assert_matches_sql, row_multiset, make_df, sql_for

FEED_BY_JOB = {
    "stream_fact_append": "order_feed",
    "stream_daily_revenue": "order_feed",
    "stream_order_lifecycle": "order_feed",
    "stream_cdc_dimension": "customer_change_log",
    "stream_scd2_history": "customer_change_log",
    "stream_dedup": "page_views",
    "stream_hourly_views": "page_views",
}


def crash_after_next_write(patch):
    """Simulate a crash after a table commit but before Spark commits the batch to its checkpoint."""
    original_set = ManifestStore.set

    def set_then_fail(store, manifest):
        original_set(store, manifest)
        raise RuntimeError("stopped")

    patch.setattr(ManifestStore, "set", set_then_fail)


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_stream_is_exactly_once_after_mid_batch_crash(spark, tmp_path, name):
    tables = made_up_shop.make_edge_case_tables(seed=11)
    feed = FEED_BY_JOB[name]
    first_batch, *later_batches = (tables[feed][start::3] for start in range(3))
    source_dir = made_up_shop.write(tmp_path / "shop", {**tables, feed: first_batch})

    def run_job():
        return JOBS[name](
            spark,
            source_dir,
            str(tmp_path / "warehouse"),
            TriggerConfig(files_per_batch=1),
        )

    run_job()
    for batch_number, rows in enumerate(later_batches, start=1):
        path = tmp_path / "shop" / f"{feed}.parquet" / f"{batch_number}.parquet"
        made_up_shop.write_source_file(path, feed, rows)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        crash_after_next_write(patch)
        run_job()
    assert_matches_sql(run_job(), sql_for(name), source_dir)


@pytest.mark.parametrize("ahead", ["order_feed", "customer_change_log"])
def test_warehouse_stream_converges_after_crash_when_either_feed_lags(
    spark, tmp_path, ahead
):
    tables = made_up_shop.make_edge_case_tables(seed=11)
    feeds = ("order_feed", "customer_change_log")
    initial_rows = {feed: tables[feed][:: 1 if feed == ahead else 4] for feed in feeds}
    source_dir = made_up_shop.write(tmp_path / "shop", tables | initial_rows)

    def run_job():
        return JOBS["stream_warehouse"](spark, source_dir, str(tmp_path / "warehouse"))

    run_job()
    (lagging_feed,) = set(feeds) - {ahead}
    path = tmp_path / "shop" / f"{lagging_feed}.parquet" / "1.parquet"
    made_up_shop.write_source_file(path, lagging_feed, tables[lagging_feed])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        crash_after_next_write(patch)
        run_job()
    assert_matches_sql(run_job(), sql_for("stream_warehouse"), source_dir)


def test_empty_feed_produces_empty_table(spark, tmp_path):
    (tmp_path / "order_feed.parquet").mkdir()
    assert JOBS["stream_daily_revenue"](spark, str(tmp_path)).isEmpty()


def test_running_totals_ignore_replayed_batch_and_drop_empty_groups(table):
    totals = RunningTotals(table, ["g"], "n")
    schema = "g string, n long, amount long"
    totals.add(make_df(schema, [("a", 1, 5), ("b", 1, 7)]), "first")
    for _ in range(2):
        totals.add(make_df(schema, [("a", -1, -5), ("b", 1, 5)]), "second")
    assert row_multiset(table.read()) == row_multiset([("b", 2, 12)])
