"""Tests that trie lookup selects the same rule as a brute-force search. All URLs are synthetic."""

import itertools
import random
from unittest.mock import patch

from quotemart.definitions import get_query_sql
from quotemart.llm import queries, urls
from quotemart.llm.tables import read_corpus
from quotemart.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_tries,
    apply_url_rules,
    find_longest_match,
)
from tests.llm.support import run_sql_on_dataframes, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://a.net?x=/es/",
        "http://a.net/es#/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://x.example.com/EN/",
        "http://notexample.com/en/",
        "http://É.NET/fr/é",
    ),
    *(
        "http://example.com:80/en/",
        "http://example.com./en/",
        "a://b://net/es/",
        "http://a\n.net/es/\nb?c",
    ),
    f"http://{'a.' * 20_000}net/es/{'b/' * 20_000}",
]


def test_url_verdicts_match_sql_definition(spark, sample_dir, tmp_path):
    pages = read_corpus(spark, sample_dir, "pages").union(
        table(spark, "pages", enumerate(EDGE_CASE_URLS, -100))
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql_on_dataframes(get_query_sql(queries.url_verdicts), pages=pages)
    assert_same_rows(queries.url_verdicts(spark, str(tmp_path)), expected)


def test_longest_match_agrees_with_brute_force_on_random_rules():
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "ba"], repeat=count)
    ]
    paths = [
        "".join(parts)
        for count in range(5)
        for parts in itertools.product("/xy", repeat=count)
    ]
    for _ in range(20):
        rules = [
            UrlRule(*map(rng.choice, ([ALLOW, BLOCK], hosts, paths[:40])))
            for _ in range(60)
        ]
        (trie,) = build_tries(rules)
        for host, path in itertools.product(hosts, paths):
            matching_rules = [
                rule
                for rule in rules
                if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
            ]
            expected = max(
                matching_rules,
                key=lambda rule: (
                    len(rule.host),
                    len(rule.path),
                    rule.verdict == BLOCK,
                ),
                default=None,
            )
            match = find_longest_match(trie, host, path)
            assert (match and match[2:]) == (
                expected and (expected.verdict, expected.host + expected.path)
            )


def test_handles_duplicate_rows_conflicting_columns_and_custom_default(spark):
    pages = with_conflicting_columns(
        table(spark, "pages", [(None, "x://a.org/docs2")] * 2 + [(1, "x://a.org/")])
    )
    verdicts_df = apply_url_rules(
        pages, [UrlRule(ALLOW, "A.org", "/docs")], default=BLOCK
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [
        (None, BLOCK),
        *[("a.org/docs", ALLOW)] * 2,
    ]
    assert apply_url_rules(pages.limit(0), []).isEmpty()


def test_splitting_rules_across_broadcasts_preserves_verdicts(spark):
    pages = table(spark, "pages", enumerate(EDGE_CASE_URLS))
    rules = [UrlRule(BLOCK, "com", "/"), *reversed(queries.URL_RULES)]
    with patch.object(urls, "MAX_TRIE_BYTES", 3000):
        assert len(list(build_tries(rules))) > 2
        multi_pass_df = apply_url_rules(pages, rules)
    assert collect_sorted_rows(multi_pass_df) == collect_sorted_rows(
        apply_url_rules(pages, rules)
    )
