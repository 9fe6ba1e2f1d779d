"""Change tracking over full snapshots: type 2 versions and insert/update/delete events.

Input is a snapshot table already reduced to one row per (snapshot, key) plus the list of
snapshots with their times. Each key's rows are ranked by snapshot position with one window
partitioned by key; consecutive-snapshot comparisons use ``lag``/``lead`` on that window, so the
whole job is one shuffle on the key however many snapshots there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snapshot_positions(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    """Number the snapshots 1, 2, ... in ``snapshot_col`` order.

    The snapshot list has one row per snapshot (a few dozen a year), so numbering it in a single
    partition is cheap.
    """
    return snapshots.withColumn("__pos", F.row_number().over(Window.orderBy(snapshot_col)))


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL."""
    return ~a.eqNullSafe(b)


def scd2_versions(rows: DataFrame, snapshots: DataFrame, key: str, snapshot_col: str, time_col: str,
                  tracked: Sequence[str]) -> DataFrame:
    """One row per version of each key, with ``valid_from``, ``valid_to`` and ``is_current``.

    A version starts where the key first appears, reappears after an absence, or a tracked value
    differs from the previous snapshot. It is valid until the time of the snapshot where it
    changes or the key is absent; the versions of the last snapshot have no end.
    """
    pos = snapshot_positions(snapshots, snapshot_col)
    ranked = rows.join(pos.select(snapshot_col, "__pos", time_col), snapshot_col)
    w = Window.partitionBy(key).orderBy("__pos")
    prev_pos = F.lag("__pos").over(w)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(c), F.lag(c).over(w))
    start = prev_pos.isNull() | (prev_pos != F.col("__pos") - 1) | changed
    marked = ranked.withColumn("__start", start.cast("int"))
    versioned = marked.withColumn("__version", F.sum("__start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = versioned.groupBy(key, "__version").agg(
        F.min_by(F.struct(*tracked, F.col(time_col).alias("valid_from")), F.col("__pos")).alias("v"),
        F.max("__pos").alias("__last"))
    ends = pos.select((F.col("__pos") - 1).alias("__last"), F.col(time_col).alias("valid_to"))
    out = grouped.join(ends, "__last", "left")
    return out.select(key, *[F.col(f"v.{c}").alias(c) for c in tracked], F.col("v.valid_from").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


def change_events(rows: DataFrame, snapshots: DataFrame, key: str, snapshot_col: str,
                  tracked: Sequence[str]) -> DataFrame:
    """Insert, update and delete events between consecutive snapshots.

    Every key of the first snapshot is an insert. ``changed_columns`` lists the differing
    tracked columns of an update, sorted; it is empty for inserts and deletes.
    """
    pos = snapshot_positions(snapshots, snapshot_col)
    last_pos = F.lit(snapshots.count())
    ranked = rows.join(pos.select(snapshot_col, "__pos"), snapshot_col)
    w = Window.partitionBy(key).orderBy("__pos")
    prev_pos = F.lag("__pos").over(w)
    next_pos = F.lead("__pos").over(w)
    diffs = F.array(*[F.when(differs(F.col(c), F.lag(c).over(w)), F.lit(c)) for c in tracked])
    marked = ranked.select(
        key, snapshot_col, "__pos",
        (prev_pos.isNull() | (prev_pos != F.col("__pos") - 1)).alias("__inserted"),
        F.array_sort(F.filter(diffs, lambda x: x.isNotNull())).alias("__diff"),
        ((next_pos.isNull() | (next_pos != F.col("__pos") + 1)) & (F.col("__pos") < last_pos)).alias("__gone"))
    empty = F.array().cast("array<string>")
    inserts = marked.filter("__inserted").select(key, snapshot_col, F.lit("insert").alias("change"),
                                                  empty.alias("changed_columns"))
    updates = marked.filter(~F.col("__inserted") & (F.size("__diff") > 0)).select(
        key, snapshot_col, F.lit("update").alias("change"), F.col("__diff").alias("changed_columns"))
    deletes = (marked.filter("__gone").select(key, (F.col("__pos") + 1).alias("__pos"))
               .join(pos.select(snapshot_col, "__pos"), "__pos")
               .select(key, snapshot_col, F.lit("delete").alias("change"), empty.alias("changed_columns")))
    return inserts.unionByName(updates).unionByName(deletes)
