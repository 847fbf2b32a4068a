"""Each data quality check detects its seeded violations, with no false positives."""

from datetime import datetime, timedelta

import pytest

from martsmith.quality import checks, profiling
from martsmith.quality.contract import write_if_compliant
from martsmith.quality.differences import diff_by_key
from martsmith.quality.freshness import evaluate_freshness
from martsmith.quality.ranges import find_range_violations
from martsmith.sources.spec import TableSpec
from tests.support import row_multiset, make_df


@pytest.fixture
def tables():
    child_df = make_df("v int", [(1,), (9,), (9,), (0,), (-1,), (None,), (None,)])
    return {"t": child_df, "parent": make_df("id int", [(1,), (1,), (0,), (None,)])}.get


CASES = [
    (checks.unique("t", "v"), [(9, 2)]),
    (checks.not_null("t", "v"), [(None,), (None,)]),
    (checks.not_negative("t", "v"), [(-1,)]),
    (checks.accepted_values("t", "v", [0, 1]), [(9, 2), (-1, 1)]),
    (checks.relationships("t", "v", "parent", "id"), [(9,), (9,), (-1,)]),
    (checks.satisfies("t", "v", "positive", lambda value: value > 0), [(0,), (-1,)]),
    (checks.satisfies("t", "v", "small", lambda value: value < 10), []),
    (
        checks.QueryCheck(
            "t", "v", "own", lambda get_table: get_table("t").where("v = 1")
        ),
        [(1,)],
    ),
]


@pytest.mark.parametrize(
    ("check", "expected"), CASES, ids=[check.name for check, _ in CASES]
)
def test_check_returns_expected_violations(tables, check, expected):
    assert row_multiset(check.violations(tables)) == row_multiset(expected)


def test_report_counts_violations_per_check(spark, tables):
    report_df = checks.run_checks(spark, tables, [check for check, _ in CASES])
    expected = [
        ("t", "v", check.name, len(violations), not violations)
        for check, violations in CASES
    ]
    assert row_multiset(report_df) == row_multiset(expected)


def test_writes_only_data_that_satisfies_contract(table):
    contract = TableSpec("t", dict.fromkeys("abcd", "int"), optional=("d",))
    drifted_df = make_df("b long, c int, d int, e int", [(None, None, None, None)])
    result = write_if_compliant(table, drifted_df, contract)
    findings = [result.findings[name] for name in "abcde"]
    assert findings == ["missing", "wrong_type", "has_nulls", "ok", "unexpected"]
    assert result.null_counts == {"b": 1, "c": 1, "d": 1}
    assert not table.exists()

    assert write_if_compliant(
        table, make_df(contract.ddl(), [(1, 2, 3, None)]), contract
    ).accepted
    assert row_multiset(table.read()) == row_multiset([(1, 2, 3, None)])


@pytest.mark.parametrize(
    ("ages", "expected"),
    [
        ([60.9, 500], (60, "pass")),
        ([61], (61, "warn")),
        ([120], (120, "warn")),
        ([121], (121, "error")),
        ([-0.5], (-1, "pass")),
        ([], (None, "error")),
    ],
)
def test_freshness_floors_age_to_whole_seconds(ages, expected):
    now = datetime(2026, 2, 13)
    df = make_df("t timestamp_ntz", [(now - timedelta(seconds=age),) for age in ages])
    freshness_df = evaluate_freshness(
        df, "t", now, timedelta(minutes=1), timedelta(minutes=2)
    )
    assert row_multiset(freshness_df.drop("newest_at")) == row_multiset([expected])


def test_range_check_compares_against_max_preceding_end():
    intervals = [(1, 9), (2, 3), (9, 10), (11, 11), (12, None), (20, 21)]
    records = [
        (1, i, *[day and datetime(2024, 1, day) for day in interval])
        for i, interval in enumerate(intervals)
    ]
    history_df = make_df(
        "k int, id int, valid_from timestamp_ntz, valid_to timestamp_ntz", records
    )
    violations_df = find_range_violations(history_df, "k", ["id"]).selectExpr(
        "id", "finding", "day(covered_until)"
    )
    expected = [
        (1, "overlap", 9),
        (3, "empty", None),
        (4, "gap", 10),
        (5, "overlap", None),
    ]
    assert row_multiset(violations_df) == row_multiset(expected)


def test_diff_by_key_reports_unmatched_rows_and_differing_columns():
    schema = "id int, a string, b string"
    source_df = make_df(schema, [(1, "x", None), (2, "x", None), (3, None, None)])
    target_df = make_df(schema, [(1, "x", None), (2, "X", ""), (4, None, None)])
    expected = [(2, "stale", "a,b"), (3, "missing", None), (4, "surplus", None)]
    assert row_multiset(
        diff_by_key(source_df, target_df, "id", ["a", "b"])
    ) == row_multiset(expected)


def test_dependency_and_grain_checks_count_null_as_distinct_value():
    df = make_df(
        "k int, a int, b int", [(1, 5, None), (1, None, None), (2, 6, 1), (2, 6, 1)]
    )
    assert row_multiset(
        profiling.find_dependency_violations(df, "k", "a")
    ) == row_multiset([(1, 2, 2)])
    assert row_multiset(profiling.varying_groups(df, "k", ["a", "b"])) == row_multiset(
        [("a", 1), ("b", 0)]
    )


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([1, 2, 2], [1, 3, 3], ("1:1", 1, 1, 1, 1, 1)),
        ([1], [1, 1], ("1:N", 1, 2, 0, 0, 2)),
        ([1, 1], [1], ("N:1", 2, 1, 0, 0, 2)),
        ([1, 1, 2], [1, 2, 2, 2], ("M:N", 2, 3, 0, 0, 5)),
        ([None], [None, 1], ("none", 0, 0, 0, 1, 0)),
    ],
)
def test_join_cardinality_is_based_on_matched_keys(left, right, expected):
    tables = {"l": make_df("k int", zip(left)), "r": make_df("k int", zip(right))}
    result = profiling.profile_join_cardinality(tables.get, "k", [("l", "r")])
    assert row_multiset(result) == row_multiset([("l", "r", *expected)])
