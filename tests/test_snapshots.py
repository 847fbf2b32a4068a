"""Tests for slowly changing dimensions and Data Vault satellites loaded from full extracts."""

import random
from datetime import datetime

import pytest

from martsmith.operators import snapshots, vault
from martsmith.operators.extracts import Extracts
from martsmith.operators.snapshots import (
    HISTORY_LAYOUT,
    CheckStrategy,
    TimestampStrategy,
    Snapshot,
)
from martsmith.sources.table import Table
from tests.support import row_multiset, failing, files, make_df, get_physical_plan

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
CITY_SNAPSHOT = Snapshot("id", ["name", "city"], CheckStrategy(["city"]))


def source(*records):
    return make_df("id int, name string, city string", records)


@pytest.fixture
def history(spark, tmp_path):
    table = Table(spark, str(tmp_path), HISTORY_LAYOUT)
    CITY_SNAPSHOT.run(table, source((1, "a", "X")), JAN)
    return table


@pytest.mark.parametrize("city", ["x", "X ", "", None])
def test_any_tracked_column_change_creates_new_version(history, city):
    CITY_SNAPSHOT.run(history, source((1, "b", city)), FEB)
    assert row_multiset(history.read()) == row_multiset(
        [(1, "a", "X", JAN, FEB), (1, "b", city, FEB, None)]
    )


@pytest.mark.parametrize("records", [[(1, "renamed", "X")], []])
def test_untracked_change_or_missing_row_is_noop(history, records):
    CITY_SNAPSHOT.run(history, source(*records), FEB)
    assert row_multiset(history.read()) == row_multiset([(1, "a", "X", JAN, None)])


def test_reverted_value_creates_new_version_without_rewriting_closed_versions(history):
    CITY_SNAPSHOT.run(history, source((1, "a", "Y")), FEB)
    closed_files = files(history, "false")
    CITY_SNAPSHOT.run(history, source((1, "a", "X")), MAR)
    assert closed_files and closed_files < files(history, "false")
    assert [row.city for row in history.read().orderBy("valid_from").collect()] == [
        "X",
        "Y",
        "X",
    ]


@pytest.mark.parametrize(
    "records", [[(2, "a", "X"), (2, "a", "X")], [(None, "a", "X")]]
)
def test_rejects_duplicate_or_null_key(history, records):
    with pytest.raises(Exception, match="null or repeated"):
        CITY_SNAPSHOT.run(history, source(*records), FEB)


def test_failed_run_preserves_history_and_can_be_retried(history):
    updated_df = source((1, "a", "Y"))
    with pytest.raises(Exception, match="stopped"):
        CITY_SNAPSHOT.run(history, failing(updated_df), FEB)
    assert row_multiset(history.read()) == row_multiset([(1, "a", "X", JAN, None)])
    CITY_SNAPSHOT.run(history, updated_df, FEB)
    assert history.read().count() == 2


@pytest.mark.parametrize("run_time", [datetime(2023, 1, 1), JAN, FEB])
@pytest.mark.parametrize("records", [[(1, "a", "Z")], [(2, "a", "Y")]])
def test_rejects_changed_source_with_stale_run_time(history, records, run_time):
    CITY_SNAPSHOT.run(history, source((1, "a", "Y")), FEB)
    with pytest.raises(ValueError, match="differs"):
        CITY_SNAPSHOT.run(history, source(*records), run_time)


def test_each_extract_in_large_archive_scans_only_its_own_partition(table):
    times = [datetime(2024, 3, 10, 2, minute, 0, minute) for minute in range(15)]
    archive = Extracts.archive(
        make_df("id int, extracted_at timestamp_ntz", enumerate(times))
    )
    runs = [
        (run.times, row_multiset(run.rows), get_physical_plan(run.rows))
        for run in archive.one_by_one(table)
    ]
    assert [run[:2] for run in runs] == [
        ((ts,), row_multiset([(i, ts)])) for i, ts in enumerate(times)
    ]
    assert all("PartitionFilters: [isnotnull(run" in plan for _, _, plan in runs)


LOADERS = {
    "type 0": (None, lambda t, e: snapshots.retain_first(t, e, "id", ["city"])),
    "type 1": (
        None,
        lambda t, e: snapshots.overwrite_updated(t, e, "id", ["city"], "updated_at"),
    ),
    "type 2 by difference": (
        HISTORY_LAYOUT,
        Snapshot("id", ["city"], CheckStrategy(["city"])).load,
    ),
    "type 2 by time": (
        HISTORY_LAYOUT,
        Snapshot("id", ["city"], TimestampStrategy("updated_at")).load,
    ),
    "satellite": (
        None,
        lambda t, e: vault.load_satellite(t, e, "id", ["city"], "city_hash"),
    ),
}


@pytest.mark.parametrize("kind", LOADERS)
def test_backfill_matches_incremental_loads_and_reloads_are_idempotent(
    spark, tmp_path, kind
):
    rng, (layout, load) = random.Random(2), LOADERS[kind]
    records = [
        (key, rng.choice(["X", "", None]), rng.choice([JAN, FEB, MAR]), extracted_at)
        for extracted_at in (JAN, FEB, MAR)
        for key in rng.sample(range(40), 30)
    ]
    schema = "id int, city string, updated_at timestamp_ntz, extracted_at timestamp_ntz"
    archive = Extracts.archive(make_df(schema, records))
    backfill_table, incremental_table = (
        Table(spark, str(tmp_path / name), layout) for name in "ab"
    )

    load(backfill_table, archive)
    for extract in archive.one_by_one(incremental_table):
        load(incremental_table, extract)
    files_before = files(incremental_table)
    load(incremental_table, archive.before(MAR))
    load(incremental_table, archive)
    assert files(incremental_table) == files_before
    assert row_multiset(incremental_table.read()) == row_multiset(backfill_table.read())
