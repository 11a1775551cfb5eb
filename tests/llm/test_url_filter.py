"""Test URL rule matching against plain string comparison. All URLs are synthetic."""

import hashlib
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, values
from tillroll.llm import queries, queries_sql
from tillroll.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tillroll.settings import SettingError
from tillroll.sources.scratch import create_small_df

CASES = {
    "https://Blog.EXAMPLE.org/en/17?x=/es/#top": (
        "blog.example.org",
        "/en/17",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
    "http://example.org/es": ("example.org", "/es", "org/", ALLOW),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "http://example.org./es/": ("example.org.", "/es/", None, ALLOW),
    "http://com/de/\nhttp://x.org/": ("com", "/de/\nhttp://x.org/", "com/de/", BLOCK),
    "://É..com/fr/é": ("É..com", "/fr/é", "com/fr/", ALLOW),
    f"http://{'a.' * 9999}com/de/{'b/' * 9999}": (
        f"{'a.' * 9999}com",
        f"/de/{'b/' * 9999}",
        "com/de/",
        BLOCK,
    ),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_urls_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_edge_case_and_duplicate_urls_match_longest_rule_without_broadcast(strained):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("host", "Rule", "verdict", "key", "suffix", "digest")
    }
    duplicated_urls_df = make_urls_df(strained, [*CASES, *CASES]).withColumns(
        conflicting_columns
    )
    classified_df = classify_urls(
        duplicated_urls_df, create_rule_table(strained, queries.URL_RULES)
    )
    expected = [
        (url, *expected_fields, "mine") for url, expected_fields in CASES.items()
    ] * 2
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "key").collect(),
        expected,
    )


def test_block_wins_ties_and_null_rule_fields_are_handled(spark):
    incomplete_rules = (ALLOW, "b.net", None), (ALLOW, None, "/"), (None, "net", "")
    rules = [(ALLOW, "a.net", "/x"), (BLOCK, "A.net", "/x"), *incomplete_rules]
    urls = ["x://a.net/x", "x://b.net", "x://c.net/", None]
    classified_df = classify_urls(
        make_urls_df(spark, urls), create_rule_table(spark, rules * 2), default=BLOCK
    )
    expected = zip(
        urls,
        ["a.net/x", "b.net", None, None],
        [BLOCK, ALLOW, BLOCK, BLOCK],
        strict=True,
    )
    assert_same_rows(classified_df.select("url", "rule", "verdict").collect(), expected)


def test_url_canonicalisation_prevents_rule_bypass(spark):
    blocked = [
        "x://a.net",
        "x://A.net.:8080/",
        "x://b.net:1@www.a.net/x",
        "x://a.net.?q",
        "x://a.net:/",
    ]
    allowed = ["x://a.net@b.net/", "x://b.net/@a.net/", "x://[::1]:80/", "", None]
    classified_df = classify_urls(
        make_urls_df(spark, blocked + allowed),
        create_rule_table(spark, [(BLOCK, "a.net", "/")]),
        canonical=True,
    )
    assert dict(values(classified_df, "url", "verdict")) == dict.fromkeys(
        blocked, BLOCK
    ) | dict.fromkeys(allowed, ALLOW)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(SettingError, match="deny"):
        classify_urls(
            make_urls_df(spark, []), create_rule_table(spark, [("deny", "a.net", "/")])
        )


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_prefix = {}
    for host in (f"h{i}.net" for i in count()):
        if (
            colliding_host := host_by_prefix.setdefault(
                hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
            )
        ) != host:
            break
    classified_df = classify_urls(
        make_urls_df(spark, [f"x://{host}/", f"x://{colliding_host}/"]),
        create_rule_table(spark, [(BLOCK, colliding_host, "/")]),
    )
    assert dict(values(classified_df, "host", "verdict")) == {
        host: ALLOW,
        colliding_host: BLOCK,
    }


def test_handles_empty_rules_or_empty_input(spark):
    assert values(
        classify_urls(
            make_urls_df(spark, ["x://a.net/"]), create_rule_table(spark, [])
        ),
        "verdict",
    ) == [(ALLOW,)]
    assert (
        classify_urls(
            make_urls_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    expected_columns, expected_rows = run_sql(sample_dir, queries_sql.URL_VERDICTS)
    result_df = queries.url_verdicts(spark, sample_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
