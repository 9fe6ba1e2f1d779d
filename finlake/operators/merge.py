"""Keyed upsert (slowly changing dimension type 1) as a DataFrame plan.

Without a transactional table format the upsert produces the whole new table: one full outer
join of target and source on the keys (one shuffle of each side), with each column taken from
the source when the source has the row and from the target otherwise. Presence flags decide,
never NULL values, so a NULL in the source overwrites. Keys compare with plain equality, so a
NULL key never matches and such rows pass through on their side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UpsertKeyError(ValueError):
    """A source key repeats in the source or matches more than one target row."""


def ambiguous_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys that repeat in the source, or that occur in the source and more than once in
    the target. One aggregation over the keys of both sides (combined map-side)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    tagged = (target.select(*keys, F.lit(1).alias("__t"), F.lit(0).alias("__s"))
              .unionByName(source.select(*keys, F.lit(0).alias("__t"), F.lit(1).alias("__s")))
              .filter(not_null))
    counts = tagged.groupBy(*keys).agg(F.sum("__t").alias("target_rows"), F.sum("__s").alias("source_rows"))
    return counts.filter((F.col("source_rows") > 1) | ((F.col("source_rows") >= 1) & (F.col("target_rows") > 1)))


def check_upsert_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``UpsertKeyError`` when the upsert would be ambiguous."""
    bad = ambiguous_keys(target, source, keys).limit(5).collect()
    if bad:
        raise UpsertKeyError(f"ambiguous upsert keys {list(keys)}: {[r.asDict() for r in bad]}")


def _merge(target: DataFrame, source: DataFrame, keys: Sequence[str], updated: set[str]) -> DataFrame:
    """Full outer join of target and source on the keys, each column chosen by row presence."""
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__t_present"))
    s = source.select(*[F.col(c).alias(f"__s_{c}") for c in cols], F.lit(True).alias("__s_present"))
    cond: Column | None = None
    for k in keys:
        eq = t[f"__t_{k}"] == s[f"__s_{k}"]
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full_outer")
    has_t = F.coalesce(F.col("__t_present"), F.lit(False))
    has_s = F.coalesce(F.col("__s_present"), F.lit(False))
    out = []
    for c in cols:
        if c in updated:
            out.append(F.when(has_s, F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}")).alias(c))
        else:
            out.append(F.when(has_t, F.col(f"__t_{c}")).otherwise(F.col(f"__s_{c}")).alias(c))
    return joined.select(*out)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None, check: bool = True) -> DataFrame:
    """The target after upserting ``source`` on ``keys``.

    Matched target rows take the source values of ``update_cols`` (all columns when None or
    empty); unmatched source rows are inserted whole; unmatched target rows stay. Output columns
    follow the target's order.
    """
    if check:
        check_upsert_keys(target, source, keys)
    cols = target.columns
    updated = set(update_cols) if update_cols else set(cols)
    return _merge(target, source.select(*cols), keys, updated)
