"""Tests that the range join assigns each URL the same rule as brute-force matching."""

import random

from pyspark.sql.functions import lit, spark_partition_id

from martsmith.llm.queries import URL_RULES
from martsmith.llm.url_rules import apply_url_rules
from tests.support import row_multiset, make_df, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_rules(pages, rules, **options):
    pages = make_df("page_id long, url string", pages).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    return apply_url_rules(pages, make_df(RULES_SCHEMA, rules), **options)


def test_parses_host_and_path_and_selects_longest_matching_rule():
    # The URLs are synthetic test data.
    cases = {
        "http://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "review"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "review"),
        "://com/de/\nx://org/": ("com", "/de/\nx://org/", "com/de/", "block"),
        "ftp://İÉ.COM/fr/": ("İÉ.com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "review"),
        None: ("", "", None, "review"),
        f"x://{'a.' * 9000}org/": (f"{'a.' * 9000}org", "/", "org/", "allow"),
    }
    pages = [*enumerate(cases), *enumerate(cases), (None, None)]
    expected = [(page_id, *cases[url]) for page_id, url in pages]
    assert row_multiset(
        run_url_rules(pages, URL_RULES, default="review")
    ) == row_multiset(expected)


def test_range_join_matches_brute_force_with_nested_rules_and_skewed_url():
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("a/!é", k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [random_host_and_path() for _ in range(1000)] + [("a.ab", "/a")] * 500
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert row_multiset(run_url_rules(pages, rules)) == row_multiset(expected)


def test_duplicate_long_rows_are_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = "/es/" + "x" * 1000
    columns = lit(None).cast("long").alias("page_id"), lit(
        f"x://example.org{path}"
    ).alias("url")
    result_df = apply_url_rules(
        spark.range(1600, numPartitions=16).select(*columns),
        make_df(RULES_SCHEMA, URL_RULES),
    )
    assert row_multiset(result_df) == {
        (None, "example.org", path, "example.org/es/", "block"): 1600
    }
    assert max(row_multiset(result_df.select(spark_partition_id())).values()) < 800


def test_scan_is_pruned_to_page_id_and_url_columns(spark, data_dir):
    pages_df = spark.read.parquet(str(data_dir / "sf0.001" / "pages.parquet"))
    plan = get_physical_plan(
        apply_url_rules(pages_df, make_df(RULES_SCHEMA, URL_RULES))
    )
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan


def test_handles_edge_case_rules_and_empty_inputs():
    edge_case_rules = [
        ("NET", None, "block"),
        (None, "/", "block"),
        ("org", "/", None),
        ("org", "/?", "block"),
    ]
    pages = [(1, "http://a.net"), (2, "http://a.org/")]
    unmatched_row = (2, "a.org", "/", None, "allow")
    assert row_multiset(run_url_rules(pages, edge_case_rules)) == row_multiset(
        [(1, "a.net", "", "net", "block"), unmatched_row]
    )
    assert row_multiset(run_url_rules(pages[1:], [])) == row_multiset([unmatched_row])
    assert run_url_rules([], URL_RULES).collect() == []
