"""A large fact table joins to its dimensions without shuffling its hashed keys."""

import re

import pytest
from pyspark.sql.functions import length

from martsmith.operators import joins
from martsmith.plans.builds import warehouse_first_build
from tests.support import assert_matches_sql, row_multiset, make_df, sql_for

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_first_build_star_join_does_not_shuffle_hashed_keys(spark, odd_shop, capsys):
    star_df = warehouse_first_build(spark, odd_shop)
    star_df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput.*: (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    fact_shuffle_inputs = [
        columns
        for columns, partitioning in exchanges
        if "order_item_id" in columns and re.search("product|customer", partitioning)
    ]
    assert len(fact_shuffle_inputs) == 2
    assert not re.search(
        r"\b(customer|product|employee)_key#", " ".join(fact_shuffle_inputs)
    )
    assert_matches_sql(star_df, sql_for("warehouse_first_build"), odd_shop)


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("repeats", [[], [("a", 4)]])
def test_join_on_hash_codes_matches_join_on_keys(monkeypatch, colliding, repeats):
    if colliding:
        monkeypatch.setattr(joins, "_code", length)
    fact_df = make_df(
        "k string, line int", [("a", 1), ("a", 1), ("b", 2), ("", 3), (None, 4)]
    )
    dim_df = make_df(
        "k string, v int", [("a", 1), ("b", 2), ("", 0), (None, 3), *repeats]
    )
    joined_df = joins.with_dimensions(fact_df, {"k": dim_df})
    expected_columns = ["k", "line", "v"]
    assert sorted(joined_df.columns) == expected_columns
    assert row_multiset(joined_df.select(*expected_columns)) == row_multiset(
        fact_df.join(dim_df, "k", "left")
    )
