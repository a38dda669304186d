"""Tests for URL rules against a brute-force reference. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest
from pyspark.errors import SparkRuntimeException

from spotgrid.llm import queries, statements
from spotgrid.llm.url_rules import index_rules, classify_urls, create_rule_table
from spotgrid.operators import tuning
from spotgrid.workspace import create_small_df
from tests.building import rows
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import run_sql, with_conflicting_columns


def pages(spark, urls):
    return create_small_df(spark, "page_id long, url string", urls)


def test_url_filter_matches_sql_and_avoids_python_udfs(spark, medium_data):
    verdicts_df = queries.url_filter(spark, medium_data)
    assert_same_rows(verdicts_df, run_sql(medium_data, statements.URL_VERDICTS_SQL))
    plan = get_physical_plan(verdicts_df)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_classifies_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        (
            "HTTP://É.Example.NET/en/a#b",
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("x://net/y://org/fr/", "net", "/y://org/fr/", "net/", "block"),
        ("http://a\n.org/fr/\n", "a\n.org", "/fr/\n", "org/fr/", "allow"),
        ("http://a.com/example.com/de/", "a.com", "/example.com/de/", None, "allow"),
        ("://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
    ]
    cases_with_ids = [(None, cases[6]), *enumerate(cases), (len(cases) - 1, cases[-1])]
    pages_df = with_conflicting_columns(
        pages(spark, [(page_id, case[0]) for page_id, case in cases_with_ids])
    )
    actual = rows(classify_urls(pages_df, create_rule_table(spark, queries.SITE_RULES)))
    assert actual == [(page_id, *case[1:]) for page_id, case in cases_with_ids]


@pytest.mark.parametrize("broadcast_limit", [tuning.MAX_BROADCAST_ROWS, 0])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(tuning, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(1)

    def join_random_parts(parts: list[str], separator: str, min_parts: int) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(min_parts, 3)))

    names = ["ad", "ads", "bad", "a-d", "x+(y"]
    patterns = [*names, "*", "ad*", "*ad"]
    urls = [
        (join_random_parts(names, ".", 1), "/" + join_random_parts(names, "/", 0))
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(patterns, ".", 2),
            "/" + join_random_parts(patterns, "/", 1),
        )
        for _ in range(120)
    ]
    rules += [("block", "*a-d*", ""), ("allow", "*a-d*", "")]

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(host_pattern + path_pattern), verdict, host_pattern + path_pattern)
            for verdict, host_pattern, path_pattern in rules
            if fnmatchcase(f".{host}", f"*.{host_pattern}")
            and fnmatchcase(path, f"{path_pattern}*")
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return rule, verdict

    pages_df = pages(
        spark,
        [(n, f"https://{host}{path}?q=ad") for n, (host, path) in enumerate(urls)],
    )
    rules_df = create_rule_table(
        spark, [(verdict, host + path) for verdict, host, path in rules]
    )
    expected = [
        (page_id, *url, *classify_brute_force(*url)) for page_id, url in enumerate(urls)
    ]
    assert rows(classify_urls(pages_df, rules_df, default="block")) == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_small_df(
        spark, "token string", [("com",)] * 3 + [("shop",)] * 2 + [("cart",)]
    )
    patterns = ["Shop.com/cart/", "shop.com/cart", "shop*.com/", "*cart*", "", None]
    index_df = index_rules(
        create_rule_table(spark, [("block", pattern) for pattern in patterns * 2]),
        tokens_df,
    )
    assert dict(rows(index_df, "rule", "token")) == {
        "shop.com/cart/": "cart",
        "shop.com/cart": "shop",
        "shop*.com/": "com",
        "*cart*": "",
    }


def test_empty_tables(spark):
    assert (
        rows(
            classify_urls(
                pages(spark, []), create_rule_table(spark, queries.SITE_RULES)
            )
        )
        == []
    )
    verdicts_df = classify_urls(
        pages(spark, [(1, "http://a.net/")]), create_rule_table(spark, [])
    )
    assert rows(verdicts_df) == [(1, "a.net", "/", None, "allow")]


def test_unknown_verdict_raises(spark):
    with pytest.raises(SparkRuntimeException, match="Unknown verdict: deny"):
        classify_urls(
            pages(spark, [(1, "http://a.net/")]),
            create_rule_table(spark, [("deny", "net/")]),
        )
