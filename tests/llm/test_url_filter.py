"""Page verdicts on made-up URLs, against a plain reading of the rules."""

import re

import pytest

from finlake.llm.url_filter import RULES, VOCABULARY, Rule, UrlJudge, judge_urls, page_verdicts

URLS = [
    "https://www.example.com/en/1", "https://m.example.com/en/1?x=1", "https://m.example.com/de/1", "http://EXAMPLE.com/en/",
    "http://example.com", "http://example.com?u=http://a.net/fr/", "https://a.net/fr/9#top", "https://a.net/FR/9", "https://net/es/",
    "https://adult-x.example.net/en/5.html", "https://adult.example.net/en/5?ref=x", "https://porn.example.org/", "https://popcorn.example.org/",
    "https://a.org/cheap/PILLS", "https://a.org/cheap/cheap", "https://winfree.org/", "https://notexample.com/en/1", "ftp://com/", "com/en/",
    None, "", "://", "https://", "https://ÄB.Org/Ä\n/x?y", "https://a.org/" + "bets/" * 20_000 + "win", "https://user@a.net:80/es/",
]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fitting:
        rule = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    terms = set(re.split(r"[\W_]+", (host + path).lower())) & set(VOCABULARY)
    return host, path, None, "block" if sum(VOCABULARY[t] for t in terms) >= 2 else "allow"


def test_verdicts(spark, scratch):
    rows = [(n, url, "page") for n, url in enumerate([*URLS, *URLS[:3]])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = page_verdicts(spark, scratch)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[1:5] for r in found.collect()} == {n: expected(url) for n, url, _ in rows}


def test_clashing_names_and_no_rows(spark):
    pages = spark.createDataFrame([("https://a.org/", "old", 1, 2)], "url string, Verdict string, terms int, `odd.name` int")
    row = judge_urls(pages).first()
    assert row.asDict() == {"url": "https://a.org/", "odd.name": 2, "host": "a.org", "path": "/", "rule": None, "verdict": "allow", "terms": []}
    assert judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("text, terms", [("free-bets", ["bets", "free"]), ("freebets", []), ("xxx", ["xxx"]), ("xxxx", []), ("free2", []), ("", [])])
def test_terms_stand_alone(text, terms):
    assert UrlJudge([], VOCABULARY).terms(text) == terms


def test_longer_host_wins_between_equally_long_rules():
    judge = UrlJudge([Rule("block", "org", "/abc"), Rule("allow", "a.org", "/a")], {})
    assert judge.rule("a.org", "/abcd").verdict == "allow"
