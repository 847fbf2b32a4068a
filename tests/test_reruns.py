"""Rerunning a job against its existing tables picks up changes in the sources."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from martsmith.jobs import JOBS
from martsmith.operators.extracts import loaded_through
from martsmith.operators.merge import MergeResult
from martsmith.plans import incremental, marts
from martsmith.plans.incremental import ChangedOrderLoader, RunResult
from martsmith.plans.models import FACT_COLUMNS
from martsmith.plans.shop import RUN_TIME, Shop
from tests import made_up_shop
from tests.support import assert_matches_sql, row_multiset, files, sql_for

FEBRUARY = datetime(2026, 2, 1)

# Rerunning these jobs must give the same result as a full load of the updated sources.
INCREMENTAL_JOBS = [
    "cdc_apply",
    "fact_order_lifecycle",
    "scd0_retain",
    "scd1_upsert",
    "scd2_change_feed",
    "scd2_timestamp",
    "vault_satellite",
]

# These jobs maintain or read the warehouse's customer history.
HISTORY_PRESERVING_JOBS = [
    "customers_snapshot",
    "dim_customers",
    "fact_orders",
    "fact_page_views",
    "fact_payments",
    "fact_returns",
    "mask_pii",
]


def run_in_parallel(run_job, job_names):
    with ThreadPoolExecutor(7) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def catch_ups(spark, odd_shop, tmp_path_factory):
    tables = made_up_shop.make_edge_case_tables()
    headers = tables["order_headers"]
    initial_tables = tables | {
        "customer_extracts": [
            row for row in tables["customer_extracts"] if row[-1].year < 2025
        ],
        "customer_change_log": tables["customer_change_log"][::2],
        "order_headers": [(*row[:3], "pending", *row[4:]) for row in headers[::2]],
        "order_feed": tables["order_feed"][::9],
        "payments": tables["payments"][::3],
    }
    initial_source_dir = made_up_shop.write(
        tmp_path_factory.mktemp("earlier"), initial_tables
    )
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_twice(name):
        JOBS[name](spark, initial_source_dir, str(base_dir / name))
        assert_matches_sql(
            JOBS[name](spark, odd_shop, str(base_dir / name)), sql_for(name), odd_shop
        )

    return run_in_parallel(run_twice, INCREMENTAL_JOBS)


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_rerun_on_changed_sources_matches_full_load(catch_ups, job):
    catch_ups[job].result()


@pytest.fixture(scope="module")
def months(tmp_path_factory):
    """Return source directories for January, with an order from a missing customer, and February.

    February adds that customer and a new order, changes another customer's city and ships an order.
    """
    tables = made_up_shop.make_clean_tables()
    price = Decimal("10.10")
    (ada, bo), created_at, updated_at = (
        tables["customers"],
        datetime(2023, 1, 1),
        datetime(2026, 1, 20),
    )
    tables["order_headers"] += [
        (3, 3, None, "pending", date(2024, 5, 1), None, "web", created_at, created_at),
        (4, 1, None, "pending", date(2026, 3, 1), None, "web", created_at, created_at),
        (5, 2, None, "pending", date(2023, 2, 1), None, "web", created_at, created_at),
    ]
    tables["order_items"] += [
        (order_id, order_id, 1, 1, price, Decimal(0)) for order_id in (3, 4, 5)
    ]
    january_dir = made_up_shop.write(tmp_path_factory.mktemp("january"), tables)

    tables["customers"] = [(*ada[:4], "Lisbon", *ada[5:]), bo, (3, *bo[1:])]
    tables["order_headers"][1] = (
        2,
        1,
        1,
        "shipped",
        date(2025, 8, 1),
        None,
        "web",
        created_at,
        updated_at,
    )
    tables["order_headers"].append(
        (6, 2, 1, "pending", updated_at.date(), None, "web", updated_at, updated_at)
    )
    tables["order_items"].append((6, 6, 1, 1, price, Decimal(0)))
    return january_dir, made_up_shop.write(tmp_path_factory.mktemp("february"), tables)


@pytest.fixture(scope="module")
def later_runs(spark, months, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("histories")

    def run_twice(name):
        options = {"salt": "made up for the test"} if name == "mask_pii" else {}
        JOBS[name](spark, months[0], str(base_dir / name), **options)
        result = JOBS[name](spark, months[1], str(base_dir / name), FEBRUARY, **options)
        return result, Shop(spark, months[1], str(base_dir / name)).customer_history()

    return run_in_parallel(run_twice, HISTORY_PRESERVING_JOBS)


@pytest.mark.parametrize("job", HISTORY_PRESERVING_JOBS)
def test_later_run_time_updates_customer_history(later_runs, job):
    _, history = later_runs[job].result()
    assert loaded_through(history) == FEBRUARY
    assert row_multiset(
        history.read().select("customer_id", "city", "valid_to")
    ) == row_multiset(
        [
            (1, "Brno", FEBRUARY),
            (1, "Lisbon", None),
            (2, "Lima", None),
            (3, "Lima", None),
        ]
    )


def test_order_from_late_arriving_customer_gets_customer_key(later_runs):
    fact_df, _ = later_runs["fact_orders"].result()
    assert (fact_df.count(), fact_df.where("customer_key IS NULL").count()) == (6, 0)


def test_rejects_changed_customers_at_same_run_time(spark, months, tmp_path):
    marts.dim_customers(spark, months[0], str(tmp_path))
    with pytest.raises(ValueError, match="give a run time after"):
        marts.dim_customers(spark, months[1], str(tmp_path))


def test_load_merges_only_changed_orders_and_rekeys_only_changed_customers(
    spark, months, tmp_path, monkeypatch
):
    def make_loader(source_dir, run_time):
        return ChangedOrderLoader(
            Shop(spark, source_dir, str(tmp_path), run_time=run_time)
        )

    assert make_loader(months[0], RUN_TIME).run() == RunResult(
        MergeResult(inserted=5), rekeyed=0
    )
    second_loader = make_loader(months[1], FEBRUARY)
    unaffected_files = files(second_loader.table, 202302) | files(
        second_loader.table, 202503
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(incremental, "catch_up_with_history", None)
        second_loader.run()
    assert second_loader.table.read().count() == 6
    assert second_loader.run() == RunResult(MergeResult(), rekeyed=2)

    fact_df = second_loader.table.read()
    assert row_multiset(fact_df.select(*FACT_COLUMNS)) == row_multiset(
        second_loader.shop.fact_orders()
    )
    assert row_multiset(
        fact_df.where("load_run = 2").select("order_id")
    ) == row_multiset([(2,), (6,)])
    assert row_multiset(fact_df.where("rekeyed").select("order_id")) == row_multiset(
        [(3,), (4,)]
    )
    files_after = files(second_loader.table)
    assert len(unaffected_files) == 2 and unaffected_files < files_after
    assert (second_loader.run(), files(second_loader.table)) == (
        RunResult(MergeResult(), 0),
        files_after,
    )


def test_new_payment_updates_lines_of_unchanged_order(spark, tmp_path_factory):
    tables = made_up_shop.make_clean_tables()
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))

    def run_load(run_time):
        source_dir = made_up_shop.write(tmp_path_factory.mktemp("source"), tables)
        loader = ChangedOrderLoader(
            Shop(spark, source_dir, warehouse_dir, run_time=run_time)
        )
        loader.run()
        return loader

    unaffected_files = files(run_load(RUN_TIME).table, 202508)
    tables["payments"].append(
        (90, 1, "bank_transfer", Decimal("4.00"), datetime(2025, 12, 30))
    )
    second_loader = run_load(FEBRUARY)
    assert row_multiset(
        second_loader.table.read().select(*FACT_COLUMNS)
    ) == row_multiset(second_loader.shop.fact_orders())
    assert unaffected_files and unaffected_files < files(second_loader.table)
