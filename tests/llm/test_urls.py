"""URL verdicts against a plain search of rules and list."""

from __future__ import annotations

import re

from sensorflow.llm import urls
from sensorflow.llm.urls import Rule, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block")]
URLS = [
    None, "", "example.com/en/1", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://a.example.com/en/", "http://badexample.com/en/",
    "http://example.com/EN/", "https://x.net/es/1", "https://x.net/es", "http://www.listed.org/a/?q=1", "http://LISTED.org/a", "http://listed.org/b",
    "x://y://z.com/a", "http://Élan.org#://q", "http://listed.org/a", "http://h.com?x=/en/",
]


def parts(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def key(url):
    host, path = parts(url)
    return host.removeprefix("www.") + path.rstrip("/")


def test_matches_plain_search(spark, monkeypatch):
    listed = ["http://listed.org/a/", "http://listed.org/a", None, "", *(f"http://l{i}.org/{i}" for i in range(400))]
    pages = URLS + [f"https://www.l{i}.org/{i}/#f" for i in range(0, 800, 3)]
    want = []
    for i, url in enumerate(pages):
        host, path = parts(url)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        blocked = key(url) and key(url) in {key(u) for u in listed}
        want.append((i, host, path, rule and rule.name, rule.verdict if rule else "block" if blocked else "allow"))
    table = spark.createDataFrame([(i, u, 1, "k") for i, u in enumerate(pages)], "page_id bigint, url string, block int, key string")
    for blocks in (1 << 16, 2):  # a filter that is too small only passes more on
        monkeypatch.setattr(urls, "MOST_BLOCKS", blocks)
        got = judge_urls(table, RULES, spark.createDataFrame([(u,) for u in listed], "url string"))
        assert sorted(map(tuple, got.collect())) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id bigint, url string")
    one = spark.createDataFrame([(1, "http://a.org/b")], "page_id bigint, url string")
    assert judge_urls(none, RULES, one).collect() == []
    assert [tuple(r) for r in judge_urls(one, RULES, none).collect()] == [(1, "a.org", "/b", None, "allow")]
