"""Time travel over append-only history tables.

A history table keeps every landed version of every row, with a load id and a landing time.
The state as of a load or an instant is the latest version per key among the rows landed by
then; rows without a key cannot be told apart and are all kept. One such state is cheapest to build
from the rows landed by then. For several, ``with_validity`` finds once in which loads each row was
current, and every state is a filter. Retention drops only versions
that a later landing of the same key superseded before the cutoff, so every as-of read at or
after the cutoff is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.operators.keys import desc_nulls_last, latest_per_key


def state_as_of(history: DataFrame, keys: Sequence[str], order: Sequence[str],
                version_col: str | None = None, version: int | None = None,
                time_col: str | None = None, as_of=None) -> DataFrame:
    """The table as it stood after load ``version`` or at instant ``as_of``.

    The version wins when both are given; giving neither is an error.
    """
    if version is not None:
        landed = history.filter(F.col(version_col) <= F.lit(version))
    elif as_of is not None:
        landed = history.filter(F.col(time_col) <= F.lit(as_of).cast("timestamp"))
    else:
        raise ValueError("give a version or a timestamp")
    return latest_per_key(landed, keys, order, keep_null_keys=True)


def with_validity(history: DataFrame, keys: Sequence[str], order: Sequence[str], version_col: str) -> DataFrame:
    """``history`` with ``superseded_in``: the first load that brought a greater row of the same key.

    A row is current from its own load until then (see ``current_in``). NULL: it still is. Rows
    without a key are never superseded. Stored, the result serves every later restore without a shuffle.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    greater = Window.partitionBy(*keys).orderBy(*desc_nulls_last(order)).rowsBetween(Window.unboundedPreceding, -1)
    return (history.filter(keyed).withColumn("superseded_in", F.min(version_col).over(greater))
            .unionByName(history.filter(~keyed), allowMissingColumns=True))


def current_in(version: int, version_col: str) -> Column:
    """Whether a row of ``with_validity`` was current after load ``version``."""
    return (F.col(version_col) <= version) & (F.col("superseded_in").isNull() | (F.col("superseded_in") > version))


def superseded_at(history: DataFrame, keys: Sequence[str], time_col: str) -> Column:
    """For each keyed row, the time of the next strictly later landing of the same key (or NULL)."""
    micros = F.unix_micros(F.col(time_col))
    w = Window.partitionBy(*keys).orderBy(micros).rangeBetween(1, Window.unboundedFollowing)
    return F.min(F.col(time_col)).over(w)


def expire_versions(history: DataFrame, keys: Sequence[str], time_col: str, cutoff) -> DataFrame:
    """Drop row versions superseded at or before ``cutoff``; rows without a key are all kept."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    keyed = history.filter(~null_key).withColumn("__superseded", superseded_at(history, keys, time_col))
    kept = keyed.filter(F.col("__superseded").isNull()
                        | (F.col("__superseded") > F.lit(cutoff).cast("timestamp"))).drop("__superseded")
    return kept.unionByName(history.filter(null_key))


def diff_versions(history: DataFrame, keys: Sequence[str], order: Sequence[str], version_col: str, old: int, new: int,
                  compared: Sequence[str], value_col: str) -> DataFrame:
    """Keys added, removed or changed between loads ``old`` and ``new`` (NULL equals NULL when comparing).

    The history is read and shuffled once: both states of a key are picked where its versions meet.
    Rows without a key are left out.
    """
    rows = with_validity(history, keys, order, version_col).dropna(subset=list(keys))
    row = F.struct(F.col(value_col).alias("value"), F.struct(*compared).alias("compared"))
    states = rows.groupBy(*keys).agg(*(F.first(F.when(current_in(v, version_col), row), ignorenulls=True).alias(name)
                                       for v, name in ((old, "old"), (new, "new"))))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.compared").eqNullSafe(F.col("new.compared")), "changed"))
    return (states.filter("old is not null or new is not null").withColumn("change", change).filter("change is not null")
            .select(*keys, "change", F.col("old.value").alias(f"old_{value_col}"), F.col("new.value").alias(f"new_{value_col}")))
