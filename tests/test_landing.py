"""Tests for ingesting CSV files and database tables, and validating or publishing the data."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from martsmith import cli
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.plans.star import star_margin_by_region
from martsmith.sources import csv_files
from martsmith.sources.shop_schema import DATABASE_NAMES, ORDER_HEADERS
from martsmith.sources.table import Table
from tests import made_up_shop
from tests.support import at, row_multiset

REQUIRED_HEADER = "order_id,customer_id,order_status,order_date"


@pytest.fixture
def warehouse(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


def files(directory, **contents):
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / f"{name}.csv").write_bytes(content.encode())
    return str(directory)


def test_large_csv_export_is_read_in_multiple_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 2000})
    lines = "".join(f"{i},7,a channel,2025-01-02\n" for i in range(500))
    export_dir = files(tmp_path, large=f"{REQUIRED_HEADER}\n{lines}")
    df = csv_files.read_exports(
        spark, export_dir, ORDER_HEADERS, RUN_TIME, line_breaks_in_values=False
    )
    assert row_multiset(df.select("order_id")) == row_multiset(
        [(i,) for i in range(500)]
    )
    assert df.select(spark_partition_id()).distinct().count() > 4


SPARSE_IDS = [-(2**63), *range(22), 2**63 - 1]


def test_builds_warehouse_from_database_and_csv_files(spark, tmp_path, warehouse):
    shop = Shop(
        spark, made_up_shop.write(tmp_path / "shop", made_up_shop.make_clean_tables())
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    for name, table in DATABASE_NAMES.items():
        df = shop.source(name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, f"shop.{table}")
    items_csv = "order_item_id,order_id,product_id,quantity,unit_price\n1,1,1,3,2.50\n"
    export_dir = files(tmp_path / "exports", lines=items_csv)
    region_map = files(tmp_path / "map", map="country,region\nCzechia,EMEA\n")

    landing_dir = f"{warehouse}/landing"
    run_time = RUN_TIME.isoformat()
    cli.main(["extract", url, warehouse, "--schema", "shop"])
    cli.main(["load", "order_items", export_dir, warehouse, run_time])
    cli.main(
        [
            "build",
            landing_dir,
            warehouse,
            run_time,
            "--region-map",
            region_map,
            "--checks",
            "none",
        ]
    )
    margins_df = star_margin_by_region(spark, landing_dir, warehouse)
    assert row_multiset(margins_df) == row_multiset(
        [(2025, 1, "EMEA", "EMEA", "Lighting", 1, 7.5, -10.5)]
    )
