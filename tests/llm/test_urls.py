"""Listed URL rules against a plain version, and mined rules on made-up labels."""

import re

import pytest

from lotline.llm import url_rules

URLS = ["https://www.Example.com/en/a.html?x=1", "http://example.com/en/", "http://example.com", "https://m.example.com/fr/1#top", "x://a.net/es/9",
        "http://net/fr/", "http://planet/fr/1", "http://a.org/es/1?u=http://b.com/", "no scheme", "", None, "://", "http://a.com?x://b.net/es/"]


def judged(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(rule), rule, verdict) for rule, verdict in url_rules.LISTED_RULES
            for rule_host, _, rest in [rule.partition("/")]
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up pages: bad where both words meet in the path, good where only one does."""
    rows = [(f"http://h{k % 7}.org/{'casino' if k % 2 else 'news'}/{'win' if k % 4 > 1 else 'rest'}/{k}", k % 4 == 3) for k in range(600)]
    return spark.createDataFrame([*rows, (None, True), ("http://a.org/", None)], "url string, bad boolean")


def test_listed_rules(spark, labelled):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, labelled.limit(0)).collect()}
    assert found == {k: judged(url) for k, url in enumerate(URLS)}


def test_mined_rules_need_the_whole_combination(spark, labelled):
    pages = spark.createDataFrame([(1, "http://new.org/casino/win/1"), (2, "http://new.org/news/win/1"), (3, "http://new.org/casino/rest"),
                                   (1, "http://new.org/casino/win/1")], "page_id long, url string")
    found = url_rules.judge_urls(pages, labelled).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in found) == [(1, "block"), (1, "block"), (2, "allow"), (3, "allow")]


def test_few_bad_pages_suffice_among_many(spark):
    """Made-up pages: a host with 20 pages, all bad, among 20,000 good ones; one with 19 is too small."""
    urls = [(f"http://good.org/{k}", False) for k in range(20_000)]
    urls += [(f"http://{host}.org/{k}", True) for host, n in (("casino", 20), ("poker", 19)) for k in range(n)]
    pages = spark.createDataFrame([(1, "http://casino.org/new"), (2, "http://poker.org/new"), (3, "http://good.org/new")], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "allow"}
