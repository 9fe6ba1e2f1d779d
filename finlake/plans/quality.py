"""Quality reports driven by the control table's rules.

Each landed table is checked in one pass (all checks are aggregates of one scan); the rules come
from the source's current control row, expanded into checks by ``expand_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.keys import conform
from finlake.operators.quality import REPORT_DDL, Check, checks_for, quality_report
from finlake.plans.control import expand_rules
from finlake.session import work_path
from finlake.sources.tables import read_table

LANDED_SOURCES = ["gl_entries", "ap_invoices", "vendor_master", "ar_invoices", "cash_receipts", "bank_lines"]


def source_report(spark: SparkSession, root: str, source_id: str, group_by: tuple[str, ...] = (),
                  checks: list[Check] | None = None) -> DataFrame:
    """Run ``source_id``'s control-table rules over its table (optionally per group)."""
    if checks is None:
        checks = checks_for(expand_rules(read_table(spark, root, "file_sources")), source_id)
    return quality_report(read_table(spark, root, source_id), checks,
                          lambda t: read_table(spark, root, t), group_by=group_by)


def dq_report_gl(spark: SparkSession, root: str) -> DataFrame:
    """The ledger source's rules over all ledger lines, in one pass; reports, never filters."""
    return conform(source_report(spark, root, "gl_entries"), REPORT_DDL)


def dq_report_by_batch(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Every landed source's rules applied to each of its landing batches.

    One grouped aggregate per source; the results are appended to a quality-results table
    partitioned by source and returned as written.
    """
    rules = expand_rules(read_table(spark, root, "file_sources")) \
        .filter(F.col("source_id").isin(LANDED_SOURCES)).orderBy("source_id", "check_seq").collect()
    by_source = {s: [Check.from_row(r) for r in rules if r.source_id == s] for s in LANDED_SOURCES}
    parts = [source_report(spark, root, s, group_by=("batch_id",), checks=by_source[s]).withColumn("source_id", F.lit(s))
             for s in LANDED_SOURCES]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    ddl = "source_id string, batch_id bigint, check_seq int, check_name string, passed boolean, observed bigint"
    out_path = out_path or work_path(spark, "quality", "batch_results")
    conform(report, ddl).write.mode("append").partitionBy("source_id").parquet(out_path)
    return conform(spark.read.schema(ddl).parquet(out_path), ddl)


# Landed tables checked for exact repeats, and columns left out of the comparison (a line
# number differs between two copies of one bank line by construction).
REPEAT_CHECKED = {"gl_entries": [], "ap_invoices": [], "vendor_master": [], "ar_invoices": [],
                  "cash_receipts": [], "bank_lines": ["line_no"]}


def landing_repeats(df: DataFrame, table_name: str, ignore: list[str] = ()) -> DataFrame:
    """Per landing (source_file, landed_at): rows and rows beyond the first copy of each distinct row.

    Rows are grouped on all compared columns (NULL equals NULL), combined map-side, then the
    per-row counts are summed per landing.
    """
    cols = [c for c in df.columns if c not in ignore]
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_landing = copies.groupBy("source_file", "landed_at").agg(
        F.sum("__copies").alias("rows"), (F.sum("__copies") - F.count(F.lit(1))).alias("extra_rows"))
    return per_landing.filter(F.col("extra_rows") > 0).withColumn("table_name", F.lit(table_name))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats within one landing of a file, for every landed table."""
    parts = [landing_repeats(read_table(spark, root, t), t, ignore) for t, ignore in REPEAT_CHECKED.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, source_file string, landed_at timestamp, rows bigint, extra_rows bigint")
