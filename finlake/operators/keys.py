"""Keyed reductions: latest row per key, exact-repeat removal, and schema conforming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    """Descending sort keys with NULL lowest (so NULL sorts last in a descending order)."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   keep_null_keys: bool = False) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (each descending, NULL lowest).

    The rows of one key meet in one partition after a single hash shuffle on the key; the rank is
    computed with ``row_number`` so ties beyond ``order`` cannot keep two rows. With
    ``keep_null_keys`` every row whose key has a NULL passes unchanged instead of being ranked.
    """
    rank_col = "__rank"
    w = Window.partitionBy(*keys).orderBy(*desc_nulls_last(order))
    if keep_null_keys:
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        keyed = df.filter(~null_key)
        unkeyed = df.filter(null_key)
        ranked = keyed.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1)
        return ranked.drop(rank_col).unionByName(unkeyed)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1)
    return ranked.drop(rank_col)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to a ``name type, ...`` schema, in that order."""
    cols = []
    for part in _split_ddl(ddl):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def column_names(ddl: str) -> list[str]:
    return [p.strip().split(" ", 1)[0] for p in _split_ddl(ddl)]


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
