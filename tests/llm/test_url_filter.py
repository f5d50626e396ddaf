"""The URL filter on small pages; all hosts and links are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.url_filter import host_links, host_of, judge_urls, path_of, spread

PAGES = "page_id long, url string, html string, host int, verdict string"
RULES = "action string, host string, path string"


def pages(spark, rows):
    """Pages with two extra columns whose names clash with results."""
    return spark.createDataFrame([(i, url, html, 7, "x") for i, (url, html) in enumerate(rows)], PAGES)


def test_hosts_and_paths(spark):
    urls = [None, "", "no scheme/a", "http://Ä.Example.COM:80/A/b?c=/#d", "x://h?u=http://other/", "a://b://c/d\ne#f", "ftp://h"]
    found = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string").orderBy("i")
    assert [tuple(r) for r in found.select(host_of(F.col("u")), path_of(F.col("u"))).collect()] == [
        ("", ""), ("", ""), ("", ""), ("Ä.example.com:80", "/A/b"), ("h", ""), ("b:", "//c/d\ne"), ("h", "")
    ]


def test_links_between_hosts(spark):
    html = """<a href="http://B.org/x">b</a> <A class=c HREF = '//c.org'>c</A> <a href=/own>o</a>
    <a href="https://a.org/self">a</a> <a href=http://b.org>b</a> http://text.org"""
    found = host_links(pages(spark, [("http://a.org/1", html), ("http://a.org/2", html), (None, html), ("http://b.org", None)]))
    assert sorted(map(tuple, found.collect())) == [("a.org", "b.org"), ("a.org", "c.org")]


def test_longest_rule_wins_and_links_decide_the_rest(spark):
    rules = [("block", "bad.net", "/"), ("allow", "Good.bad.net", "/en/"), ("allow", "good.org", "/")]
    rows = [
        ("http://bad.net/a", "block", "bad.net/"),
        ("http://x.good.bad.net/en/1", "allow", "good.bad.net/en/"),
        ("http://good.bad.net/fr/1", "block", "bad.net/"),
        ("http://notbad.net/", "allow", None),
        ("http://bad.net", "block", None),
        ("http://good.org/", "allow", "good.org/"),
        ("http://friend.com/", "allow", None),
        ("http://spam.com/", "block", None),
        ("http://spam.com/", "block", None),
        ("http://lonely.com/", "allow", None),
        (None, "allow", None),
    ]
    links = [("good.org", "friend.com"), ("friend.com", "other.com"), ("spam.com", "bad.net"), ("spam.com", "friend.com")]
    links = spark.createDataFrame(links, "source string, target string")
    rules = spark.createDataFrame(rules, RULES)
    table = pages(spark, [(url, None) for url, *_ in rows])
    found = judge_urls(table, links, rules, keep=("page_id", "host")).orderBy("page_id").collect()
    assert [(r.verdict, r.rule) for r in found] == [tuple(row[1:]) for row in rows]
    assert found[1].asDict().keys() == {"page_id", "host", "path", "rule", "verdict"}
    assert judge_urls(table.limit(0), links.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(table, links.limit(0), rules.limit(0)).collect()} == {"allow"}


def test_spread_matches_a_plain_power_iteration(spark):
    graph = {"a": ["b", "c"], "b": ["c"], "c": ["a"], "d": ["a"], "e": []}
    links = spark.createDataFrame([("k", s, t) for s, ts in graph.items() for t in ts], "kind string, source string, target string")
    seeds = {"a": 0.75, "e": 0.25}
    ranks = dict(seeds)
    for _ in range(7):
        moved = {host: 0.2 * seeds.get(host, 0) for host in graph}
        for host, targets in graph.items():
            for target in targets:
                moved[target] += 0.8 * ranks.get(host, 0) / len(targets)
        ranks = moved
    start = spark.createDataFrame([("k", *s) for s in seeds.items()], "kind string, host string, mass double")
    found = {r.host: r.mass for r in spread(links, start, rounds=7, damping=0.8).collect()}
    assert found == pytest.approx({host: mass for host, mass in ranks.items() if mass})
