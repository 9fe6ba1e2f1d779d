"""Page filter on URLs: host rules first, a weighted vocabulary for all other pages.

A rule allows or blocks a host with its subdomains, below a path. Where no rule fits, one
Aho-Corasick pass over the host and path finds the vocabulary's terms that stand alone between
characters other than letters and digits. A strict term blocks the page by itself; soft terms, which
clean pages use too, block it only when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read_table

#: Terms that mark a page by themselves.
STRICT_TERMS = [
    "camgirls", "cialis", "hentai", "keygen", "milf", "porn", "porno", "sexcam", "sexcams", "viagra", "warez", "xxx",
]
#: Terms that mark a page when different ones meet.
SOFT_TERMS = [
    "ads", "adult", "bet", "bets", "betting", "bonus", "cam", "cams", "casino", "cheap", "click", "crack", "dating",
    "earn", "escort", "farm", "free", "gambling", "jackpot", "loan", "loans", "nude", "payday", "pharmacy", "pills",
    "poker", "serial", "sex", "slots", "spam", "torrent", "track", "tracker", "win", "x",
]
#: Weight at which a page is blocked; a strict term weighs as much, a soft one half of it.
BLOCK_WEIGHT = 2
VOCABULARY = {term: BLOCK_WEIGHT for term in STRICT_TERMS} | {term: 1 for term in SOFT_TERMS}


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

JUDGED = pa.struct([("rule", pa.string()), ("verdict", pa.string()), ("terms", pa.list_(pa.string()))])


class UrlJudge:
    """Judges pages by rules and vocabulary; both are held whole by every task."""

    def __init__(self, rules: Iterable[Rule], vocabulary: Mapping[str, int]):
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host, []).append(rule)
        self._weights = dict(vocabulary)
        self._terms = ahocorasick.Automaton()
        for term in self._weights:
            self._terms.add_word(term, term)
        self._terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest fitting rule; of equally long ones, that with the longest host."""
        best, left = None, host
        while left:
            for rule in self._rules.get(left, ()):
                if path.startswith(rule.path) and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                    best = rule
            left = left.partition(".")[2]
        return best

    def terms(self, text: str) -> list[str]:
        """The different vocabulary terms in ``text`` that no letter or digit adjoins."""
        if not self._weights or not text:
            return []
        found = set()
        for last, term in self._terms.iter(text):
            first = last + 1 - len(term)
            if not text[first - 1:first].isalnum() and not text[last + 1:last + 2].isalnum():
                found.add(term)
        return sorted(found)

    def judge(self, host: str, path: str) -> dict:
        rule = self.rule(host, path)
        terms = self.terms(host + lowered(path))
        heavy = sum(map(self._weights.get, terms)) >= BLOCK_WEIGHT
        verdict = rule.verdict if rule else "block" if heavy else "allow"
        return {"rule": rule and rule.host + rule.path, "verdict": verdict, "terms": terms}


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case, all else as it is."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL. The host goes from the first ``://`` to the next ``/``, ``?`` or ``#``, the path on to ``?`` or ``#``.

    Only A-Z of the host are lower-cased. Both are empty for null and without ``://``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = tuple(RULES), vocabulary: Mapping[str, int] | None = None,
               url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the vocabulary ``terms`` found.

    Every row is judged on its own, so nothing is shuffled and repeated rows get equal verdicts.
    ``rule`` is null where the vocabulary decides. Pages without a host are allowed. Columns of
    these names in ``pages`` are replaced.
    """
    rules, vocabulary = list(rules), dict(VOCABULARY if vocabulary is None else vocabulary)
    judge: list[UrlJudge] = []  # built by the first batch of a task

    def rows(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if not judge:
            judge.append(UrlJudge(rules, vocabulary))
        return pa.array(map(judge[0].judge, hosts.to_pylist(), paths.to_pylist()), JUDGED)

    host, path = url_parts(F.col(url))
    judged = F.arrow_udf(rows, "struct<rule: string, verdict: string, terms: array<string>>").asNondeterministic()
    made = ["host", "path", "judged"]
    found = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path")).withColumn("judged", judged("host", "path"))
    own = [F.col("page")[name].alias(name) for name in pages.columns if name.lower() not in {*made[:2], "rule", "verdict", "terms"}]
    return found.select(*own, "host", "path", "judged.rule", "judged.verdict", "judged.terms")


def page_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every page's verdict: ``page_id, host, path, rule, verdict, terms``."""
    return judge_urls(read_table(spark, tables_root, "pages").select("page_id", "url")).drop("url")
