from __future__ import annotations

import re

import pytest

from paylens.llm.queries import url_verdicts
from paylens.llm.url_filter import filter_urls

ALLOW, BLOCK = ("example.net/en/", "org/fr/"), ("net/", "example.com/de/")
URLS = [
    None, "", "no address", "http://", "HTTP://A.Example.NET/en/1?x=/a#b", "http://example.net/EN/1", "x://net/", "x://net",
    "http://bnet/en/", "http://é.ORG/fr/ü/1", "http://org/fr/\nline", "http://a.example.com/de/?u=http://net/", "http://example.com?/de/",
]


def by_hand(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in ALLOW + BLOCK:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, url, None, "x") for i, url in enumerate(URLS)], "page_id int, url string, bad boolean, rule string")
    found = {r.page_id: r for r in filter_urls(pages, ALLOW, BLOCK).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        assert (found[i].host, found[i].path, found[i].rule) == by_hand(url)
        assert found[i].verdict == ("block" if found[i].rule in BLOCK else "allow")
    assert filter_urls(pages.limit(0)).count() == 0


def test_a_bad_branch_is_rejected_and_similar_ones_are_merged(spark):
    rows = [(f"http://shop.example/{s}/item{i}.html", i % 3 != 0 and s == "ads" if i % 2 else None) for s in ("ads", "en", "de") for i in range(400)]
    rows += [(f"http://small.example/x{i}/", True) for i in range(3)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    found = {r.url: r for r in filter_urls(pages).collect()}
    assert {r.verdict for u, r in found.items() if "/ads/" in u} == {"block"}
    assert {r.verdict for u, r in found.items() if "/ads/" not in u} == {"allow"}
    assert {r.template for u, r in found.items() if "shop" in u} == {"/ads/*", "/en/*", "/de/*"} or {
        r.template for u, r in found.items() if "shop" in u
    } == {"/ads/*", "/*/*"}


@pytest.mark.parametrize("above", [3, 5])
def test_a_bad_branch_deep_in_the_tree_is_rejected(spark, above):
    """The branch lies below segments that all pages share, and below others that few pages share."""
    start = "/".join(f"part{chr(97 + i)}" for i in range(above - 1))
    urls = [(f"http://deep.example/{start}/topic{chr(97 + i % 26)}{i % 7}/{s}/p/{i}.html", s == "spam") for s in ("spam", "news", "help") for i in range(400)]
    found = filter_urls(spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert {r.verdict for r in found if "/spam/" in r.url} == {"block"}
    assert {r.verdict for r in found if "/spam/" not in r.url} == {"allow"}


def test_stored_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    found = url_verdicts(spark, odd).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((key((r.page_id, r.host, r.path, r.rule)) for r in found)) == sorted(key((r.page_id, *by_hand(r.url))) for r in pages)
