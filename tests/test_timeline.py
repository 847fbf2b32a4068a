"""Timeline window operations return the same results whether or not hot keys are sliced."""

import random

import pytest
from pyspark.sql.functions import isnotnull

from martsmith.operators.timeline import HOT_KEY_ROWS, Timeline
from tests.support import row_multiset, make_df


def make_skewed_records():
    """Generate records with about half on key 1, all at one timestamp. The null key is also hot."""
    rng = random.Random(1)
    keys = [rng.choice([1, 1, 1, None, 2, rng.randrange(3, 60)]) for _ in range(600)]
    return [
        (
            key,
            0 if key == 1 else rng.randrange(9),
            i,
            rng.choice([None, rng.randrange(i + 1)]),
        )
        for i, key in enumerate(keys)
    ]


def make_timeline(records):
    return Timeline.of(
        make_df("k int, t int, id int, v int", records), "k", ["t", "id"]
    )


def brute_force(records):
    for key in {record[0] for record in records}:
        key_rows = sorted(record[1:] for record in records if record[0] == key)
        for position, (_, row_id, value) in enumerate(key_rows):
            if value is not None:
                previous_id = key_rows[position - 1][1] if position else None
                preceding_max = max(
                    (v for _, _, v in key_rows[:position] if v is not None),
                    default=None,
                )
                next_id = next(
                    (i for _, i, v in key_rows[position + 1 :] if v is not None), None
                )
                yield row_id, previous_id, preceding_max, position, next_id


@pytest.mark.parametrize("hot_key_rows", [1, 50, 10_000])
def test_window_operations_match_brute_force(settings, hot_key_rows):
    settings({HOT_KEY_ROWS: hot_key_rows})
    records = make_skewed_records()
    timeline = (
        make_timeline(records)
        .with_previous("before", "id")
        .with_earlier_max("greatest", "v")
        .with_earlier_count("place")
        .where(isnotnull("v"))
        .with_next("after", "id")
    )
    result_df = timeline.rows().select(
        "id", "before.id", "greatest", "place", "after.id"
    )
    assert row_multiset(result_df) == row_multiset(list(brute_force(records)))


def test_hot_key_is_split_across_slices_despite_tied_timestamps(settings):
    settings({HOT_KEY_ROWS: 200})
    timeline = make_timeline(make_skewed_records())
    assert timeline.ordinary.where("k = 1").isEmpty()
    assert max(row_multiset(timeline.sliced.select("_slice")).values()) < 30


def test_all_hot_keys_are_split_when_they_outnumber_tasks(settings):
    settings({HOT_KEY_ROWS: 30})
    timeline = make_timeline([(i % 10, 0, i, None) for i in range(1000)])
    assert timeline.ordinary.isEmpty()
    assert max(row_multiset(timeline.sliced.select("k", "_slice")).values()) < 50
