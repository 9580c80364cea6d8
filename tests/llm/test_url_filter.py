"""Tests that the sweep-line URL filter matches a brute-force check of every rule against every page."""

import random
import re
from collections import Counter

from clickfold.llm import queries, queries_sql
from clickfold.llm.intervals import join_prefixes
from clickfold.llm.url_filter import apply_url_rules, create_rule_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import awkward, get_physical_plan, table

PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?x=/",
    "http://internet/",
    "http://É.Example.NET/en/#/de/",
    "http://example.net/EN/",
    "http://example.net:80/en/",
    "http://u@example.net/en/",
    "http://a.net./",
    "x\n://a\n.org/fr/\U0010ffff\nz?u=http://b.net/",
]


def reference_url_decision(page_id, url, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


def test_query_matches_sql_without_python_udfs_or_cross_joins(spark, sample_site):
    result = queries.url_verdicts(spark, sample_site)
    assert_matches_sql(result, sample_site, queries_sql.URL_VERDICTS)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_edge_case_and_duplicate_pages(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *enumerate(EDGE_CASE_URLS),
        (None, "http://example.net/en/"),
    ]
    pages = awkward(table(spark, rows, PAGES_SCHEMA), "host", "path", "rule", "stack")
    actual = apply_url_rules(
        pages, create_rule_table(spark, queries.URL_RULES), trim_hosts=False
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_url_decision(*row, queries.URL_RULES) for row in rows
    )


def test_nested_rules_and_skewed_url_across_range_partitions(spark, as_if_huge):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *("http://" + "".join(generate_host_and_path()) for _ in range(1000)),
                *["http://a.b/x"] * 500,
            ]
        )
    )
    actual = apply_url_rules(
        table(spark, rows, PAGES_SCHEMA), create_rule_table(spark, rules)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        reference_url_decision(*row, rules) for row in rows
    ]


def test_join_prefixes_returns_all_matching_prefixes_in_order(spark, as_if_huge):
    keys = ["", "a", "ab", "abc", "abd", "b", "é"] * 20
    prefixes = ["", "a", "abc", "ab", "c"]
    probes = table(spark, zip(keys, keys), "key string, row string")
    actual = join_prefixes(
        probes, table(spark, zip(prefixes, prefixes), "key string, value string")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (key, sorted(filter(key.startswith, prefixes))) for key in keys
    )


def test_host_matching_ignores_userinfo_port_case_and_trailing_dot(spark):
    pages = table(
        spark,
        enumerate(["http://u:p@bad.org/", "http://bad.org:8080", "http://BAD.org./x"]),
        PAGES_SCHEMA,
    )
    rules = create_rule_table(
        spark,
        [("block", "Bad.org", None), ("allow", "bad.org", ""), ("block", None, "/")],
    )
    assert {
        (row.host, row.verdict) for row in apply_url_rules(pages, rules).collect()
    } == {("bad.org", "block")}


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    result = apply_url_rules(
        table(spark, [(1, "http://a/b")], PAGES_SCHEMA),
        create_rule_table(spark, []),
        default="block",
    )
    assert [tuple(row) for row in result.collect()] == [(1, "a", "/b", None, "block")]
