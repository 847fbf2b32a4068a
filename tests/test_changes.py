"""Tests that CDC events produce the same tables regardless of arrival order and batching."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from martsmith.operators.changes import ChangeFeed, ChangeHistory, Replica
from tests.support import row_multiset, make_df

FEED = ChangeFeed("id", ["name", "city"])
CHANGE_LOG_SCHEMA = "change_seq long, op string, id int, name string, city string, changed_at timestamp_ntz"
INITIAL_RECORDS = [(key, "first", "X") for key in range(6)]


def step(index):
    return datetime(2026, 1, 1) + timedelta(days=10 * index)


def make_initial_df():
    return make_df("id int, name string, city string", INITIAL_RECORDS)


def make_shuffled_batches(seed):
    rng = random.Random(seed)
    ops = ["update", "update", "insert", "delete"]
    change_log = [
        (
            seq,
            rng.choice(ops),
            rng.randrange(1, 9),
            f"n{seq}",
            rng.choice(["X", "X", None]),
        )
        + (step(rng.randrange(-1, 12)),)
        for seq in range(90)
    ]
    delivered_events = rng.sample(change_log + change_log[:30], 120)
    return change_log, [
        delivered_events[start : start + 40] for start in range(0, 120, 40)
    ]


def replay_expected_versions(change_log):
    versions = [[*row, step(0), None] for row in INITIAL_RECORDS]
    deduplicated_changes = {
        (change[5], change[2]): change
        for change in sorted(change_log)
        if change[5] > step(0)
    }
    for (changed_at, key), (_, op, _, name, city, _) in sorted(
        deduplicated_changes.items()
    ):
        current = next((v for v in versions if v[0] == key and v[4] is None), None)
        if current and op != "delete" and current[2] == city:
            continue
        if current:
            current[4] = changed_at
        if op != "delete":
            versions.append([key, name, city, changed_at, None])
    return versions


@pytest.fixture
def history(table):
    history = ChangeHistory(table, FEED, ["city"])
    history.start_from(make_initial_df(), step(0))
    return history


@pytest.mark.parametrize("seed", [1, 2])
def test_history_matches_reference_after_each_batch_and_replay(history, seed):
    _, batches = make_shuffled_batches(seed)
    applied_changes = set()
    for batch in [*batches, batches[0]]:
        history.apply(make_df(CHANGE_LOG_SCHEMA, batch))
        applied_changes.update(batch)
        stored_rows = history.table.read().orderBy("id", "valid_from").collect()
        assert row_multiset(stored_rows) == row_multiset(
            replay_expected_versions(applied_changes)
        )
        assert all(
            a.valid_to <= b.valid_from for a, b in pairwise(stored_rows) if a.id == b.id
        )


def test_noop_change_creates_version_when_late_arriving_change_precedes_it(history):
    history.apply(make_df(CHANGE_LOG_SCHEMA, [(2, "update", 1, "back", "X", step(5))]))
    assert history.table.read().count() == len(INITIAL_RECORDS)
    history.apply(make_df(CHANGE_LOG_SCHEMA, [(1, "update", 1, "away", "Y", step(2))]))
    versions_df = history.table.read().where("id = 1").select("name", "valid_to")
    assert row_multiset(versions_df) == row_multiset(
        [("first", step(2)), ("away", step(5)), ("back", None)]
    )


def test_replica_converges_to_latest_change_per_key(table):
    change_log, batches = make_shuffled_batches(3)
    replica = Replica(table, FEED)
    for batch in [*batches, batches[0]]:
        replica.start_from(make_initial_df())
        replica.apply(make_df(CHANGE_LOG_SCHEMA, batch))

    expected_state = {row[0]: (*row, None) for row in INITIAL_RECORDS}
    for seq, op, key, name, city, _ in change_log:
        expected_state[key] = None if op == "delete" else (key, name, city, seq)
    assert row_multiset(replica.read()) == row_multiset(
        [row for row in expected_state.values() if row]
    )


def test_stale_change_does_not_restore_deleted_key(table):
    replica = Replica(table, FEED)
    replica.apply(make_df(CHANGE_LOG_SCHEMA, [(2, "delete", 1, None, None, step(1))]))
    replica.apply(make_df(CHANGE_LOG_SCHEMA, [(1, "insert", 1, "a", "X", step(1))]))
    assert replica.read().isEmpty()
