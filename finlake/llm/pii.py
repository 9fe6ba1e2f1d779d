"""Personal data by bootstrapped contextual extraction.

Fixed formats (e-mail and IP addresses, payment cards, phone numbers) are the seeds. The word in
front of a seed is a lexical pattern; everything that looks like an identifier is an instance of
the pattern in front of it. Patterns are scored by the share of their instances that are known to
be personal, instances by the patterns they follow, in turns. Instances that confident patterns
agree on are reported as well. All steps are DataFrame operations.

Positions count code points. Patterns use possessive quantifiers and look-behind so that a text of
any length is scanned in linear time; they match what their plain forms would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import kept, read_table

KINDS = ("email", "ip", "card", "phone", "context")
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Something written like an identifier: a token with a digit or an at sign.
IDENTIFIER = r"(?<![\w.@-])(?=[A-Za-z_.-]*+[0-9@])\w(?:[\w.@-]*\w)?"
#: Turns of scoring patterns and instances.
TURNS = 3
#: Score from which an instance is reported.
LEAST_SCORE = 0.9
#: Distinct instances that a pattern is doubted by; few instances never make it confident.
DOUBT = 1.0

_MATCHES = "array<struct<start: long, end: long, value: string, gap: string>>"
_SPANS = "array<struct<start: long, kind: int, end: long, value: string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their position and the text since the match before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["gap"].alias("gap"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_MATCHES).alias("found")),
                         place, lambda done: done["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(_MATCHES))


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)


def format_spans(text: Column) -> Column:
    """Findings of the fixed formats, leftmost and non-overlapping within each kind, by position."""

    def spans(number: int, kind: str) -> Column:
        valid = F.filter(matches(text, FORMATS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    return F.array_sort(F.concat(*(spans(number, kind) for number, kind in enumerate(FORMATS))))


def _candidates(docs: DataFrame) -> DataFrame:
    """One row per identifier-like token outside the fixed formats, and per finding (``seed``) that one begins.

    The instance of a finding is its whole text: the ``1`` of a phone number is nothing personal elsewhere.
    """
    tokens = docs.select("doc_id", "text_hash", "spans", F.explode("tokens").alias("token"))
    begun = F.filter("spans", lambda s: (s["start"] <= F.col("token.start")) & (F.col("token.start") <= s["start"] + 1))
    finding = F.get(begun, F.lit(0))["value"]
    inside = F.exists("spans", lambda s: (s["start"] < F.col("token.end")) & (F.col("token.start") < s["end"]))
    return (tokens.select("doc_id", "text_hash", "token.start", "token.end", F.coalesce(finding, "token.value").alias("instance"),
                          F.col("token.context").alias("pattern"), finding.isNotNull().alias("seed"), inside.alias("inside"))
            .filter("pattern != '' and (seed or not inside)").drop("inside"))


def score_instances(edges: DataFrame, turns: int = TURNS) -> DataFrame:
    """Scores of all instances from the graph ``pattern, instance, seed``: ``instance, score``.

    Seeds keep the score 1. Any other instance has the mean confidence of its patterns, and a
    pattern the summed score of its distinct instances over their number plus ``DOUBT``.
    """
    edges = edges.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    edges = kept(edges, "pii-edges")
    scored = edges.withColumn("score", F.col("seed"))
    for turn in range(turns):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("confidence"))
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(
            F.greatest(F.max("seed"), F.avg("confidence")).alias("score"))
        instances = kept(instances, f"pii-scores-{turn}")
        scored = edges.join(instances, "instance")
    return instances


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each row of ``docs`` (``doc_id, text``): ``doc_id, spans``.

    ``spans`` has ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``value``, by position. Null and
    empty texts have none. Repeated rows have equal findings. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.transform(matches(text, IDENTIFIER), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.lower(F.regexp_extract(F.substring(m["gap"], -64, 64), r"(\p{L}+)[^\p{L}]*$", 1)).alias("context")))
    found = kept(docs.select("doc_id", F.xxhash64("doc_id", text).alias("text_hash"),
                             format_spans(text).alias("spans"), tokens.alias("tokens")), "pii-formats")
    candidates = _candidates(found)
    accepted = score_instances(candidates.select("pattern", "instance", "seed")).filter(F.col("score") >= LEAST_SCORE)
    extra = (candidates.filter("not seed").join(accepted, "instance", "left_semi").groupBy("doc_id", "text_hash")
             .agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end", F.col("instance").alias("value"))).alias("extra"))
             .withColumnsRenamed({"doc_id": "extra_id", "text_hash": "extra_hash"}))
    return found.join(extra, F.col("doc_id").eqNullSafe(F.col("extra_id")) & (F.col("text_hash") == F.col("extra_hash")), "left"
                      ).select("doc_id", F.array_sort(F.concat("spans", F.coalesce("extra", F.array().cast(_SPANS)))).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def document_pii(spark: SparkSession, tables_root: str) -> DataFrame:
    """Personal data per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The hash covers the fixed-format findings; ``spans`` lists all findings.
    """
    found = find_personal_data(read_table(spark, tables_root, "documents"))
    count = lambda number: F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(FORMATS))
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(FORMATS)),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
