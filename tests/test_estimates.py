"""Tests that approximate aggregates stay within error bounds and models meet accuracy targets."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from martsmith.plans import audits, audits_sql, learning, reports, reports_sql
from tests import made_up_shop
from tests.support import row_multiset, run_sql


@pytest.fixture(params=["odd_shop", "empty_shop", "sf0.01"])
def source_dir(request, data_dir):
    if request.param.startswith("sf"):
        return str(data_dir / request.param)
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (reports.approx_distinct_buyers, reports_sql.EXACT_DISTINCT_BUYERS),
        (audits.approx_key_profile, audits_sql.EXACT_KEY_PROFILE),
    ],
    ids=["buyers", "profile"],
)
def test_distinct_counts_are_within_five_percent(spark, source_dir, job, exact_sql):
    estimated = {row[:-1]: row[-1] for row in job(spark, source_dir).collect()}
    exact = {row[:-1]: row[-1] for row in run_sql(exact_sql, source_dir).fetchall()}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, source_dir):
    rows = reports.approx_order_value_quantiles(spark, source_dir).collect()
    groups = run_sql(reports_sql.SORTED_ORDER_VALUES, source_dir).fetchall()
    exact = {(year, channel): values for year, channel, values in groups}
    assert {row[:2]: row.order_count for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        values, tolerance = exact[row[:2]], 0.005 * row.order_count + 1
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.order_count
                <= max_rank + tolerance
            )


def test_daily_baseline_matches_least_squares_fit(spark, source_dir):
    rows = (
        learning.daily_volume_baseline(spark, source_dir).orderBy("date_day").collect()
    )
    daily_counts_sql = "SELECT order_date, count(*) FROM order_headers GROUP BY ALL"
    orders_per_day = dict(run_sql(daily_counts_sql, source_dir).fetchall())
    days = [row.date_day for row in rows]
    counts = np.array([orders_per_day.get(day, 0) for day in days])
    weekdays = np.eye(7)[[day.weekday() for day in days]]
    months = np.eye(12)[[day.month - 1 for day in days]]
    design_matrix = np.column_stack([np.arange(len(days)), weekdays, months])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, counts, rcond=None)[0]
    abs_residuals = np.abs(counts - fitted)

    assert len(rows) == 1096 and [row.order_count for row in rows] == list(counts)
    assert [row.expected_orders for row in rows] == pytest.approx(fitted, abs=1e-9)
    anomaly_threshold = max(1, 3 * np.sqrt(np.mean(abs_residuals**2)))
    assert [row.is_unusual for row in rows] == list(abs_residuals > anomaly_threshold)


def test_return_risk_holdout_auc_exceeds_threshold(spark, data_dir):
    predictions = learning.return_risk_model(spark, str(data_dir / "sf0.1")).collect()
    negative_scores = sorted(
        row.return_probability for row in predictions if row.was_returned is False
    )
    positive_scores = [
        row.return_probability for row in predictions if row.was_returned
    ]
    u_statistic = (
        sum(
            bisect_left(negative_scores, p) + bisect_right(negative_scores, p)
            for p in positive_scores
        )
        / 2
    )
    assert u_statistic / (len(negative_scores) * len(positive_scores)) > 0.72


def test_return_risk_assigns_valid_probability_to_every_holdout_order(
    spark, source_dir
):
    predictions = learning.return_risk_model(spark, source_dir).collect()
    holdout_sql = """SELECT order_id FROM order_headers SEMI JOIN order_items USING (order_id)
    WHERE order_date >= '2025-07-01'"""
    assert row_multiset([row[:1] for row in predictions]) == row_multiset(
        run_sql(holdout_sql, source_dir).fetchall()
    )
    assert all(0 <= row.return_probability <= 1 for row in predictions)


def test_return_risk_has_no_label_leakage_from_holdout_orders(
    spark, odd_shop, tmp_path
):
    tables = made_up_shop.make_edge_case_tables()
    tables["order_headers"] = [
        (*order[:3], "returned", *order[4:]) if order[4] >= date(2025, 7, 1) else order
        for order in tables["order_headers"]
    ]
    original_scores, relabeled_scores = (
        dict(learning.return_risk_model(spark, source).drop("was_returned").collect())
        for source in (odd_shop, made_up_shop.write(tmp_path, tables))
    )
    assert original_scores == pytest.approx(relabeled_scores, abs=1e-9)
