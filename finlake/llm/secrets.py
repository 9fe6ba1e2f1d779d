"""Secrets in source, configuration and prose by assignment-aware lexing.

A lexer reads assignments in the notations of programming languages, shells, JSON and YAML as pairs
of a name and a literal. A name assigned from another name takes that one's literal, so the literal
is judged by every name it reaches. It is reported when one of these names is sensitive, unless the
whole of it is a placeholder or it reads like code. Fixed
formats (assignments to well-known names, access key ids, long hexadecimal strings) are always
reported.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read_table

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

_PAIR = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|[:=])[ \t]*+
                       (?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"',;(){}\[\]]++))""",
                   re.ASCII | re.VERBOSE)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
#: Literals that stand for a value filled in elsewhere; the whole literal has one of these forms.
_PLACEHOLDER = re.compile(r"""(?:\$\{[^{}]*\}|\$\([^()]*\)|\$[a-z_]\w*|\{\{.*\}\}|\{[^{}]*\}|<[^<>]*>|<%.*%>|%\([^()]*\)[sdr]|%\w+%)+
                              |\*+|(?:[a-z]+[_-])*x{4,}|[a-z_\s-]*example[a-z_\s-]*|change[_-]?me|your[_-][a-z_-]*""",
                          re.ASCII | re.IGNORECASE | re.VERBOSE)
_MARKS = re.compile(r"[^\w\s.<>:/]")

#: How strongly the parts of a name speak for a secret; a name is sensitive from a sum of 1.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
    "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "key": 0.5, "api": 0.5, "access": 0.5,
    "private": 0.5, "auth": 0.5, "signing": 0.5, "encryption": 0.5, "client": 0.25, "pass": 0.75, "db": 0.25,
}
#: Literals of sensitive names count from this many characters.
LEAST_LITERAL = 6
#: What speaks for a literal rather than code or prose; it counts from a sum of 1.
QUOTED, DIGITS, MARK = 1.0, 1.0, 0.5


class Span(NamedTuple):
    """A finding from code point ``start`` to ``end`` (exclusive)."""

    start: int
    kind: str
    end: int


def _sensitive(name: str) -> bool:
    parts = {part.lower() for part in _NAME_PARTS.findall(name)}
    return sum(NAME_WEIGHTS.get(part, 0.0) for part in parts) >= 1


def _is_value(value: str, quoted: bool) -> bool:
    """Whether what a sensitive name is given is a value of its own."""
    score = QUOTED * quoted + DIGITS * bool(re.search(r"\d", value)) + MARK * len(_MARKS.findall(value))
    return score >= 1 and not _PLACEHOLDER.fullmatch(value)


def base_spans(text: str) -> list[Span]:
    """Findings of the fixed formats, leftmost and non-overlapping within each kind."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [Span(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, list[tuple[int, int]]] = {}
    aliases: list[tuple[str, str]] = []
    for match in _PAIR.finditer(text):
        group = match.lastindex
        value = match[group]
        if group == 4 and _IDENTIFIER.fullmatch(value):
            aliases.append((match[1], value))  # a bare word is a literal only if it names nothing
        literals.setdefault(match[1], []).append(match.span(group))
    sources: dict[str, list[str]] = {}
    for name, value in aliases:
        if value in literals:
            sources.setdefault(name, []).append(value)
    reached, waiting = set(), [name for name in literals if _sensitive(name)]
    while waiting:
        name = waiting.pop()
        if name not in reached:
            reached.add(name)
            waiting += sources.get(name, [])
    return [Span(a, "literal", b) for name in reached for a, b in literals[name]
            if b - a >= LEAST_LITERAL and text[a:b] not in literals and _is_value(text[a:b], text[a - 1] in "\"'")]


def find_secrets(text: str | None) -> list[Span]:
    """All findings by start, then kind. A literal inside a fixed-format finding is not repeated."""
    text = text or ""
    base = base_spans(text)
    extra = [s for s in literal_spans(text) if not any(b.start <= s.start and s.end <= b.end for b in base)]
    return sorted({*base, *extra}, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secrets_column(text: Column) -> Column:
    """Array of ``kind, start, end`` (code points) for each text; null and empty texts have none."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_secrets(t.as_py())] for t in texts], _SPANS)

    return F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>").asNondeterministic()(text)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_root: str) -> DataFrame:
    """Secrets per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    The hash covers the fixed-format findings; ``spans`` lists all findings.
    """
    found = read_table(spark, tables_root, "documents").select("doc_id", secrets_column(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("found")).alias("spans"))
