"""Every job that can be expressed in SQL matches its reference query exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martsmith.jobs import JOBS
from martsmith.operators.timeline import HOT_KEY_ROWS
from tests.support import assert_matches_sql, sql_for

# These jobs are tested against error bounds and accuracy thresholds instead.
JOBS_WITHOUT_SQL = {
    "approx_distinct_buyers",
    "approx_key_profile",
    "approx_order_value_quantiles",
    "daily_volume_baseline",
    "return_risk_model",
}
EXACT_JOBS = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]

HOT_KEY_SPLITTING_JOBS = [
    "check_scd_ranges",
    "fact_customer_moves",
    "first_customer_history",
    "scd2_change_feed",
    "scd3_previous",
    "scd6_hybrid",
]


@pytest.fixture(
    scope="module",
    params=[
        "odd_shop",
        pytest.param("dirty_shop", marks=pytest.mark.thorough),
        pytest.param("small_shop", marks=pytest.mark.thorough),
        pytest.param("empty_shop", marks=pytest.mark.thorough),
    ],
)
def comparisons(request, spark):
    """Compare the selected jobs with their SQL on one dataset, concurrently as each mostly waits."""
    source_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, source_dir), sql_for(name), source_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", HOT_KEY_SPLITTING_JOBS)
def test_job_matches_reference_sql_with_hot_key_splitting(
    spark, odd_shop, settings, name
):
    settings({HOT_KEY_ROWS: 4})
    assert_matches_sql(JOBS[name](spark, odd_shop), sql_for(name), odd_shop)
