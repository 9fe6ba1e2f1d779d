"""Data-quality checks evaluated in one pass.

Every check of a rule set becomes one aggregate expression, so a table is scanned once however
many checks it has, and the report rows are produced from that single aggregate row (or one row
per group) with ``inline``. Referential checks add one left join to the distinct lookup keys,
Checks only report; they never drop rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

REPORT_DDL = "check_seq int, check_name string, passed boolean, observed bigint, detail string"


@dataclass(frozen=True)
class Check:
    """One quality check, as expanded from a source's JSON rules."""
    check_seq: int
    check_name: str
    column_name: str | None = None
    min_rows: int | None = None
    min_value: float | None = None
    max_value: float | None = None
    lookup: str | None = None

    @property
    def kind(self) -> str:
        return self.check_name.split(":", 1)[0]

    @staticmethod
    def from_row(row) -> "Check":
        d = row.asDict()
        return Check(**{k: d.get(k) for k in Check.__dataclass_fields__})


def checks_for(rules: DataFrame, source_id: str) -> list[Check]:
    """The expanded checks of one source, in order (a handful of configuration rows)."""
    rows = rules.filter(F.col("source_id") == source_id).orderBy("check_seq").collect()
    return [Check.from_row(r) for r in rows]


def _bound(value: float, dtype) -> Column:
    lit = F.lit(value)
    if isinstance(dtype, NumericType) and dtype.typeName().startswith("decimal"):
        return lit.cast("decimal(38,6)")
    return lit.cast("double")


def _ranged_value(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return F.col(column).try_cast("double")
    return F.col(column)


def quality_report(df: DataFrame, checks: Sequence[Check],
                   lookup: Callable[[str], DataFrame],
                   group_by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregate; one report row per check plus 'overall'.

    ``lookup`` resolves a table name of a referential rule (``table.column``) to a DataFrame.
    With ``group_by`` the checks run per group (for example per landing batch).
    """
    data = df
    columns = set(df.columns)
    aggs: list[Column] = []
    specs = []
    for i, chk in enumerate(checks):
        name = f"__o{i}"
        col = chk.column_name
        missing = col is not None and col not in columns
        if chk.kind == "invalid_rules" or missing:
            specs.append((chk, None))
            continue
        if chk.kind == "null_check":
            aggs.append(F.count_if(F.col(col).isNull()).alias(name))
        elif chk.kind == "min_row_count":
            aggs.append(F.count(F.lit(1)).alias(name))
        elif chk.kind == "range_check":
            v = _ranged_value(df, col)
            dtype = df.schema[col].dataType
            lo = _bound(chk.min_value, dtype) if chk.min_value is not None else None
            hi = _bound(chk.max_value, dtype) if chk.max_value is not None else None
            outside = F.lit(False)
            if lo is not None:
                outside = outside | (v < lo)
            if hi is not None:
                outside = outside | (v > hi)
            aggs.append(F.count_if(F.coalesce(outside, F.lit(False))).alias(name))
        elif chk.kind == "referential_check":
            table, key = chk.lookup.split(".", 1)
            flag = f"__ref{i}"
            keys = (
                lookup(table).select(F.col(key).alias(f"__key{i}")).distinct()
                .withColumn(flag, F.lit(True)))
            data = data.join(keys, data[col] == keys[f"__key{i}"], "left").drop(f"__key{i}")
            aggs.append(F.count_if(F.col(col).isNotNull() & F.col(flag).isNull()).alias(name))
        else:
            specs.append((chk, None))
            continue
        specs.append((chk, name))

    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__unused")]
    agg = data.groupBy(*group_by).agg(*aggs) if group_by else data.agg(*aggs)

    rows = []
    passes = []
    for chk, name in specs:
        if name is None:
            observed, passed, detail = F.lit(None).cast("bigint"), F.lit(False), F.lit(None).cast("string")
        else:
            observed = F.col(name).cast("bigint")
            txt = observed.cast("string")
            c = chk.column_name
            if chk.kind == "null_check":
                passed = observed == 0
                detail = F.concat(txt, F.lit(f" nulls in '{c}'"))
            elif chk.kind == "min_row_count":
                passed = observed >= F.lit(chk.min_rows)
                detail = F.concat(txt, F.lit(f" rows found, minimum: {chk.min_rows}"))
            elif chk.kind == "range_check":
                passed = observed == 0
                detail = F.concat(txt, F.lit(f" values outside range in '{c}'"))
            else:
                passed = observed == 0
                detail = F.concat(txt, F.lit(f" orphans in '{c}'"))
        passes.append(passed)
        rows.append(F.struct(F.lit(chk.check_seq).cast("int").alias("check_seq"),
                             F.lit(chk.check_name).alias("check_name"),
                             passed.alias("passed"), observed.alias("observed"),
                             detail.alias("detail")))
    failed = F.lit(0)
    for p in passes:
        failed = failed + F.when(p, 0).otherwise(1)
    rows.append(F.struct(F.lit(len(specs) + 1).cast("int").alias("check_seq"),
                         F.lit("overall").alias("check_name"),
                         (failed == 0).alias("passed"), failed.cast("bigint").alias("observed"),
                         F.lit(None).cast("string").alias("detail")))
    return agg.select(*group_by, F.inline(F.array(*rows)))
