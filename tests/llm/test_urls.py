import re

import pytest

from millrace.llm.urls import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"), ("com", "/x", "block"),
    ("example.com", "/", "allow"), ("example.com", "/x/y", "block"), ("twice.org", "/", "block"), ("twice.org", "/", "allow"),
    (None, "/", "block"), ("org", None, "block"), ("org", "/", None),
]
URLS = [
    None, "", "no scheme.net/", "http://", "http://net/", "http://net", "https://EXAMPLE.Net/en/a?b=/c", "http://example.net/EN/",
    "http://badexample.net/en/", "http://b.a.example.net/en/x", "http://example.com/x/y#z", "http://m.example.com/xyz",
    "http://other.com/x", "http://other.com/y", "ftp://twice.org/?q", "http://example.com?x/y", "x://y://example.net/en/",
    "http://example.org/" + "long/" * 5000, "http://example.net/en/\nnext", "http://example.com/x", "http://example.com/x",
]


def brute(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = [
        (len(h) + len(p), len(h), h + p, v) for h, p, v in sorted(RULES[:8], key=lambda r: r[2], reverse=True)
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = min((f for f in fits if f[:2] == max(fits)[:2]), default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("filter_bytes", [16 << 20, 64])
def test_matches_trying_every_rule(spark, filter_bytes):
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    more = spark.range(3000).selectExpr("concat('site', id, '.io') host", "'/' path", "'block' verdict")
    rows = judge_urls(pages, rules.unionByName(more), most_filter_bytes=filter_bytes).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(i, *brute(u)) for i, u in enumerate(URLS)]


def test_repeated_rows_no_rules_and_no_rows(spark):
    rules = spark.createDataFrame(RULES[:2], "host string, path string, verdict string")
    pages = spark.createDataFrame([(None, "http://a.net/")] * 3, "page_id int, url string")
    assert [r.verdict for r in judge_urls(pages, rules).collect()] == ["block"] * 3
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), default="keep").collect()] == ["keep"] * 3
    assert judge_urls(pages.limit(0), rules).count() == 0
