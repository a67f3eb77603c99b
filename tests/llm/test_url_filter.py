"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

from barlytics.llm.jobs import URL_RULES
from barlytics.llm.url_filter import filter_urls


def judged(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_url(spark, sf001):
    rules = [*URL_RULES, ("example.org", "/en/1", "block"), ("io", "", "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    odd = ["http://X.NET", "http://a.example.net/en/?q=://b", "no scheme/x", None, "", "ftp://IO?x", "http://.net/a", "a://b://c.net/", "http://net/"]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").union(
        spark.createDataFrame([(-i, u) for i, u in enumerate(odd * 2)], "page_id long, url string"))
    rows = {(r.page_id): r for r in filter_urls(pages, table).collect()}
    urls = {r.page_id: r.url for r in pages.collect()}
    assert filter_urls(pages, table).count() == pages.count() and filter_urls(pages.limit(0), table).count() == 0
    for page, url in urls.items():
        r = rows[page]
        assert (r.host, r.path, r.rule, r.verdict) == judged(url, rules), url
    assert filter_urls(pages, table.limit(0)).where("verdict <> 'allow'").count() == 0
