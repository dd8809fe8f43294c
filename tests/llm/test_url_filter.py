"""Tests for URL filtering, checked against brute-force matching of every rule. All URLs are synthetic."""

import re
from itertools import product

from tests.llm.corpus import PAGE_SCHEMA, sorted_tuples, table
from tests.support import get_executed_plan, spark_conf
from wattledger.llm.frames import BROADCAST_BYTES_CONF
from wattledger.llm.queries import url_verdicts
from wattledger.llm.url_filter import (
    UrlRule,
    classify_urls,
    build_rule_index,
    create_rule_table,
)

SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
SITE_RULES |= {"com/fr/": "allow", "com/de/": "block"}


def reference_site_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        site
        for site in SITE_RULES
        if f".{host}".endswith(f".{site.partition('/')[0]}")
        and path.startswith(f"/{site.partition('/')[2]}")
    ]
    rule = max(matching_rules, key=len, default=None)
    return (
        host,
        path,
        rule,
        SITE_RULES.get(rule, "block" if "casino" in host else "allow"),
    )


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    hosts = [
        "org",
        ".org",
        "EXAMPLE.org",
        "a.example.org",
        "anexample.org",
        "example.org:80",
        "É.com",
        "a\nb.com",
        "",
    ]
    hosts += ["casino.example.com", "casino.org", "exampleXorg"]
    paths = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/en/17",
        "/en/2",
        "/fr/x?y#z",
        "/de/",
        "?x=.com/de/",
        "#.org/",
        "/.org/es/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)] + [
        None,
        "",
        "example.org/es/",
        "://org/",
    ]
    rows = [*enumerate(urls), (None, "a://b://org/"), (0, urls[0]), (0, urls[1])]
    table(spark, PAGE_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = url_verdicts(spark, str(tmp_path))
    assert sorted_tuples(row[:5] for row in result_df.collect()) == sorted_tuples(
        (page_id, *reference_site_verdict(url)) for page_id, url in rows
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_matches_wildcards_separators_and_anchors_with_broadcast_disabled(spark):
    rules = [
        UrlRule(pattern)
        for pattern in ("^ads^", "/track*.gif|", "banner", "||cdn.", "(a+b)$", None)
    ]
    rules += [
        UrlRule("^ads^policy", "allow"),
        UrlRule("/tie", "allow"),
        UrlRule("/tie"),
        UrlRule("ok", "allow", priority=5),
    ]
    expected_pattern_by_url = {
        "http://ads.x.net/": "^ads^",
        "http://x.net/ADS": "^ads^",
        "http://x.net/loads/": None,
        "http://x.net/ads/policy": "^ads^policy",
        "http://x.net/tracker/1.gif": "/track*.gif|",
        "http://x.net/tracker/1.gifs": None,
        "http://x.net/?mybanners": "banner",
        "http://a.cdn.net/": "||cdn.",
        "http://acdn.net/.cdn.": None,
        "http://x.net/(a+b)$": "(a+b)$",
        "http://x.net/tie": "/tie",
        "http://ads.x.net/book": "ok",
    }
    with spark_conf(
        spark, {BROADCAST_BYTES_CONF: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        classified_rows = classify_urls(
            table(spark, PAGE_SCHEMA, enumerate(expected_pattern_by_url)),
            create_rule_table(spark, rules),
        ).collect()
    assert {row.url: row.pattern for row in classified_rows} == expected_pattern_by_url
    assert {row.pattern for row in classified_rows if row.verdict == "allow"} == {
        None,
        "^ads^policy",
        "ok",
    }


def test_indexes_rule_by_rarest_full_token_with_trigram_fallback(spark):
    tokens_df = spark.createDataFrame(
        zip(["example", "example", "org", "org", "en", "*art", "*/pa"]), "token string"
    )
    expected_token_by_pattern = {
        "||example.org/en/rare": "en",
        "/Part": "*par",
        "a*bc": "",
    }
    index_df = build_rule_index(
        create_rule_table(spark, list(map(UrlRule, expected_token_by_pattern))),
        tokens_df,
    )
    assert (
        dict(index_df.select("pattern", "token").collect()) == expected_token_by_pattern
    )


def test_handles_empty_input_empty_rules_and_very_long_url(spark):
    assert (
        classify_urls(
            table(spark, PAGE_SCHEMA, []), create_rule_table(spark, [UrlRule("x")])
        ).collect()
        == []
    )
    pages_df = table(spark, PAGE_SCHEMA, [(1, f"http://{'a.' * 200_000}org/")])
    assert (
        classify_urls(pages_df, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    assert (
        classify_urls(pages_df, create_rule_table(spark, [UrlRule("||org/")]))
        .first()
        .pattern
        == "||org/"
    )
