import random

import pytest
from pyspark.sql.functions import array, col, lit

from gridshift.llm.cascade import build_cascade
from gridshift.llm.urls import apply_url_rules
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    get_executed_plan,
    collect_rows,
)
from tests.rows import make_df

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_rules(spark, urls, rules, **options):
    pages = make_df(spark, enumerate(urls), "page_id bigint, url string")
    return apply_url_rules(pages, make_df(spark, rules, RULE_SCHEMA), **options)


def test_cascade_membership_is_exact_for_all_keys_in_universe(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    # A low n_universe raises the first level's false positive rate, exercising the deeper levels.
    cascade = build_cascade(universe.filter("id % 10 = 0"), universe, n_universe=1)
    assert len(cascade.levels) >= 3
    is_member = cascade.contains_each(array("key"))[0]
    assert universe.filter(is_member != (col("id") % 10 == 0)).isEmpty()


@pytest.mark.parametrize("max_cascade_bytes", [0, 10**6])
def test_verdicts_match_brute_force(spark, max_cascade_bytes):
    rng = random.Random(1)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(1, 4)))
        return host, f"/{''.join(rng.choices('xy/', k=4))}"[: rng.randrange(6)]

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [make_host_and_path() for _ in range(3000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "allow", None))[2:])
        )
    urls = [f"https://{host}{path}?to=a.b/x" for host, path in url_parts]
    result_df = run_url_rules(spark, urls, rules, max_cascade_bytes=max_cascade_bytes)
    assert to_sorted_tuples(result_df, "page_id", "verdict", "rule") == expected
    assert ("Join" in get_executed_plan(result_df)) == (max_cascade_bytes == 0)


def test_parses_edge_case_urls(spark):
    cases = {
        None: ("", "", None),
        "example.org/x": ("", "", None),
        "HTTP://WWW.Example.ORG/Path#a/b": ("www.example.org", "/Path", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?next=/x": ("example.org", "", None),
        "http://É.org/a\nb://c/d": ("É.org", "/a\nb://c/d", "org/"),
        "http://notorg/": ("notorg", "/", None),
        f"x://{'a.' * 50_000}org/": (f"{'a.' * 50_000}org", "/", "org/"),
    }
    result_df = run_url_rules(
        spark, cases, [("ORG", "/", "allow"), (None, "/", "allow")], default="block"
    )
    assert to_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == [
        (i, *parts, "allow" if parts[2] else "block")
        for i, parts in enumerate(cases.values())
    ]


def test_preserves_extra_columns_and_duplicate_rows(spark):
    pages = make_edge_case_documents(spark).withColumns(
        {"url": lit("a://b/c"), "host": lit(1)}
    )
    rows = collect_rows(
        apply_url_rules(pages, make_df(spark, [("b", None, "block")], RULE_SCHEMA))
    )
    assert [(row["host"], row["verdict"]) for row in rows] == [("b", "block")] * len(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(rows)


def test_handles_empty_pages_or_rules(spark):
    assert collect_rows(run_url_rules(spark, [], [("org", "/", "block")])) == []
    assert to_sorted_tuples(
        run_url_rules(spark, ["http://a.org/"], []), "rule", "verdict"
    ) == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [("a", "/", "deny"), ("a/b", "/", "block"), ("a", "b", "block")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        run_url_rules(spark, [], [rule])
