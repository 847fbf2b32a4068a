"""Tests that effective-dated joins select exactly one version, even from a malformed history."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from martsmith.operators.effective import VersionLookup, as_of
from tests.support import at, row_multiset, make_df

HISTORY_SCHEMA = "k int, id int, valid_from timestamp_ntz, valid_to timestamp_ntz"
FACTS_SCHEMA = "k int, day date"

MIDDAY_CHANGE = [("01-01", "06-01 15:30"), ("06-01 15:30", None)]
SAME_DAY_CHANGES = [
    ("01-01", "06-01 09:00"),
    ("06-01 09:00", "06-01 17:00"),
    ("06-01 17:00", None),
]
WITH_GAP = [("01-01", "02-01"), ("02-01", "03-01"), ("05-01", None)]
OVERLAPPING = [("01-01", "07-01"), ("06-01", None)]
ALL_CLOSED = [("01-01", "02-01"), ("02-01", "03-01")]
INVERTED_FIRST_RANGE = [("03-01", "01-01"), ("03-02", None)]


def make_history(ranges):
    intervals = [
        [at(bound and f"2024-{bound}") for bound in bounds] for bounds in ranges
    ]
    return make_df(
        HISTORY_SCHEMA, [(1, i, *bounds) for i, bounds in enumerate(intervals)]
    )


def attach(history_df, facts_df):
    return VersionLookup.of(history_df, "k", ["id"], ["id"]).attach(
        facts_df, "day", "match"
    )


@pytest.mark.parametrize(
    ("ranges", "day", "expected"),
    [
        (MIDDAY_CHANGE, date(2023, 12, 31), (0, "fallback")),
        (MIDDAY_CHANGE, date(2024, 5, 31), (0, "covered")),
        (MIDDAY_CHANGE, date(2024, 6, 1), (1, "covered")),
        (MIDDAY_CHANGE, None, (0, "fallback")),
        (SAME_DAY_CHANGES, date(2024, 6, 1), (2, "covered")),
        (WITH_GAP, date(2024, 4, 1), (0, "fallback")),
        (OVERLAPPING, date(2024, 6, 15), (0, "covered")),
        (ALL_CLOSED, date(2024, 3, 1), (0, "fallback")),
        (INVERTED_FIRST_RANGE, date(2024, 2, 1), (0, "fallback")),
        ([], date(2024, 1, 1), (None, "none")),
    ],
)
def test_selects_earliest_covering_version_or_falls_back_to_earliest(
    ranges, day, expected
):
    assert row_multiset(
        attach(make_history(ranges), make_df(FACTS_SCHEMA, [(1, day)]))
    ) == row_multiset([(1, day, *expected)])


def test_lookup_matches_brute_force_on_long_and_malformed_histories():
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    versions = []
    for i in range(1500):
        key, start_hour = rng.choice([1, 1, rng.randrange(200)]), rng.randrange(
            24 * 600
        )
        end_hour = (
            None
            if key > 1 and rng.random() < 0.2
            else start_hour + rng.randrange(-30, 90)
        )
        bounds = [
            None if h is None else start + timedelta(hours=h)
            for h in (start_hour, end_hour)
        ]
        versions.append((key, i, *bounds))
    days = [start.date() + timedelta(days=n) for n in range(-5, 610)]
    facts = [(key, day) for day in days for key in (1, rng.choice([None, *range(220)]))]

    def find_expected_match(key, day):
        key_versions = sorted(
            (valid_from, i, valid_to)
            for k, i, valid_from, valid_to in versions
            if k == key
        )
        for valid_from, i, valid_to in key_versions:
            if valid_from.date() <= day and (valid_to is None or day < valid_to.date()):
                return i, "covered"
        return (key_versions[0][1], "fallback") if key_versions else (None, "none")

    history_df = make_df(HISTORY_SCHEMA, versions)
    result_df = attach(history_df, make_df(FACTS_SCHEMA, facts))
    assert row_multiset(result_df) == row_multiset(
        [(*fact, *find_expected_match(*fact)) for fact in facts]
    )
    blocks_df = VersionLookup.of(history_df, "k", ["id"], ["id"]).blocks
    assert blocks_df.agg(F.max(size("_versions"))).collect()[0][0] == 32


def test_lookup_supports_streaming_facts(spark, tmp_path):
    make_df(FACTS_SCHEMA, [(1, date(2024, 6, 1))]).write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(FACTS_SCHEMA).parquet(str(tmp_path / "in"))
    writer = attach(make_history(MIDDAY_CHANGE), stream_df).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "out")).select("id")
    ) == row_multiset([(1,)])


@pytest.mark.parametrize(
    ("ranges", "moment", "expected"),
    [
        (MIDDAY_CHANGE, "06-01 15:29", [0]),
        (MIDDAY_CHANGE, "06-01 15:30", [1]),
        (OVERLAPPING, "06-15", [0, 1]),
        (WITH_GAP, "04-01", []),
    ],
)
def test_as_of_compares_full_timestamps_without_fallback(ranges, moment, expected):
    valid_df = as_of(make_history(ranges), at(f"2024-{moment}"))
    assert sorted(row.id for row in valid_df.collect()) == expected
