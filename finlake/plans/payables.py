"""Payables: cleansing raw invoice text, the current invoice table, upserts and AP reports.

Invoices land as CSV text; an invoice lands first as OPEN and may land again later with a new
status or amount. The current state of an invoice is its latest landing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.text import blank_to_null, clean_text, is_blank, month_start, strict_iso_date, \
    strict_money, strip_ws
from finlake.operators.keys import column_names, conform, desc_nulls_last, latest_per_key
from finlake.operators.merge import upsert
from finlake.operators.quality import checks_for, quality_report
from finlake.plans.control import expand_rules
from finlake.plans.vendors import current_vendor_names
from finlake.session import work_path
from finlake.sources.tables import read_table, write_table

AP_TEXT_COLUMNS = ["invoice_id", "vendor_id", "po_number", "invoice_date", "due_date", "amount",
                   "currency", "status", "description"]
AP_DDL = ("invoice_id string, vendor_id string, po_number string, invoice_date date, due_date date, "
          "amount decimal(18,2), currency string, status string, description string, source_file string, "
          "landed_at timestamp, batch_id bigint")
AP_COLUMNS = column_names(AP_DDL)
# Order that picks the current landing of an invoice: latest landing, then greatest values.
INVOICE_VERSION_ORDER = ["landed_at", "status", "amount", "invoice_id", "vendor_id", "po_number",
                         "invoice_date", "due_date", "currency", "description", "source_file", "batch_id"]
MONEY = "decimal(28,2)"
AS_OF = dt.date(2024, 3, 30)
AGING_BUCKETS = ["current", "1-30", "31-60", "61-90", "90+", "no_due_date"]


def cleanse_invoices(raw: DataFrame) -> DataFrame:
    """Typed invoices from raw text: trimmed, blanks to NULL, strict money and ISO dates.

    ``bad_fields`` counts amount, invoice_date and due_date values that were present but did not
    parse. Case is never changed; lineage columns pass through.
    """
    cleaned = raw.select(*[clean_text(c).alias(c) for c in AP_TEXT_COLUMNS], "source_file", "landed_at", "batch_id")
    typed = cleaned.select(
        "invoice_id", "vendor_id", "po_number",
        strict_iso_date("invoice_date").alias("invoice_date"),
        strict_iso_date("due_date").alias("due_date"),
        strict_money("amount").alias("amount"),
        "currency", "status", "description", "source_file", "landed_at", "batch_id",
        (F.when(F.col("amount").isNotNull() & strict_money("amount").isNull(), 1).otherwise(0)
         + F.when(F.col("invoice_date").isNotNull() & strict_iso_date("invoice_date").isNull(), 1).otherwise(0)
         + F.when(F.col("due_date").isNotNull() & strict_iso_date("due_date").isNull(), 1).otherwise(0))
        .alias("bad_fields"))
    return typed


def cleanse_ap_invoices(spark: SparkSession, root: str) -> DataFrame:
    return conform(cleanse_invoices(read_table(spark, root, "ap_invoices")), AP_DDL + ", bad_fields int")


def reduce_invoices(cleansed: DataFrame) -> DataFrame:
    """One row per non-NULL invoice id (its latest landing); rows without an id are each kept."""
    return latest_per_key(cleansed.select(*AP_COLUMNS), ["invoice_id"], INVOICE_VERSION_ORDER,
                          keep_null_keys=True)


def current_invoices(cleansed: DataFrame) -> DataFrame:
    """The invoice table after applying every landing in order, with ``first_batch`` and
    ``first_landed`` (earliest batch and landing of each invoice).

    Applying landings one by one as upserts keeps, per invoice, its row from its latest landing;
    landings rise with ``landed_at``, so one ranking over all landings gives the same table in a
    single shuffle on ``invoice_id``.
    """
    keyed = cleansed.filter(F.col("invoice_id").isNotNull()).select(*AP_COLUMNS)
    by_id = Window.partitionBy("invoice_id")
    ranked = (keyed
              .withColumn("first_batch", F.min("batch_id").over(by_id))
              .withColumn("first_landed", F.min("landed_at").over(by_id))
              .withColumn("__rank", F.row_number().over(by_id.orderBy(*desc_nulls_last(INVOICE_VERSION_ORDER)))))
    return ranked.filter(F.col("__rank") == 1).drop("__rank")


def silver_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Current invoices (lazily), with ``first_batch`` and ``first_landed``."""
    return current_invoices(cleanse_invoices(read_table(spark, root, "ap_invoices")))


def silver_ap_invoices(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Payables job: cleanse the landings, check each landing, and build the current invoice table.

    The payables quality rules run per landing batch in one grouped pass and the report is
    written; the invoice table is written clustered by invoice id.
    """
    out_path = out_path or work_path(spark, "silver", "ap_invoices")
    cleansed = cleanse_invoices(read_table(spark, root, "ap_invoices"))
    rules = expand_rules(read_table(spark, root, "file_sources"))
    report = quality_report(cleansed, checks_for(rules, "ap_invoices"),
                            lambda t: read_table(spark, root, t), group_by=["batch_id"])
    report.write.mode("overwrite").parquet(f"{out_path}/quality")
    table = conform(current_invoices(cleansed), AP_DDL + ", first_batch bigint")
    return write_table(table, f"{out_path}/invoices", keys=["invoice_id"])


def reduced_landing(landing_rows: DataFrame) -> DataFrame:
    """A landing's rows with typed values, one per invoice; rows without an invoice id are left out."""
    return reduce_invoices(cleanse_invoices(landing_rows)).filter(F.col("invoice_id").isNotNull())


def upsert_landing(current: DataFrame, landing_rows: DataFrame,
                   update_cols: list[str] | None = None) -> DataFrame:
    """One daily step: cleanse a landing, reduce it to one row per invoice and upsert it.

    The reduced landing has one row per invoice id and ``current`` is the output of earlier
    steps (also one row per id), so the ambiguity check of a general upsert cannot fire here and
    is skipped, saving a pass over the table per landing.
    """
    return upsert(current.select(*AP_COLUMNS), reduced_landing(landing_rows), ["invoice_id"], update_cols, check=False)


def _split_upsert(spark: SparkSession, root: str, update_cols: list[str] | None,
                  split_batch: int, out_path: str | None) -> DataFrame:
    cleansed = cleanse_invoices(read_table(spark, root, "ap_invoices"))
    out_path = out_path or work_path(spark, "silver", "ap_upsert")
    target = write_table(conform(reduce_invoices(cleansed.filter(F.col("batch_id") <= split_batch)), AP_DDL),
                         f"{out_path}/target")
    source = reduce_invoices(cleansed.filter(F.col("batch_id") > split_batch))
    result = upsert(target, source, ["invoice_id"], update_cols)
    return write_table(conform(result, AP_DDL), f"{out_path}/result")


def upsert_ap_invoices(spark: SparkSession, root: str, split_batch: int = 45,
                       out_path: str | None = None) -> DataFrame:
    """Upsert invoices landed after ``split_batch`` into the table built from earlier landings.

    The target is written first and stays readable; the result goes to a new location.
    """
    return _split_upsert(spark, root, None, split_batch, out_path)


def upsert_ap_status_only(spark: SparkSession, root: str, split_batch: int = 45,
                          out_path: str | None = None) -> DataFrame:
    """As ``upsert_ap_invoices`` but matched invoices take only the new status."""
    return _split_upsert(spark, root, ["status"], split_batch, out_path)


def dq_report_ap(spark: SparkSession, root: str) -> DataFrame:
    """The payables source's quality rules over the raw invoice text, in one pass."""
    rules = expand_rules(read_table(spark, root, "file_sources"))
    raw = read_table(spark, root, "ap_invoices")
    report = quality_report(raw, checks_for(rules, "ap_invoices"), lambda t: read_table(spark, root, t))
    return conform(report, "check_seq int, check_name string, passed boolean, observed bigint, detail string")


def aging_bucket(days: Column, due_date: Column) -> Column:
    """Days-past-due bucket; invoices without a due date get their own bucket."""
    return (F.when(due_date.isNull(), "no_due_date")
            .when(days <= 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60")
            .when(days <= 90, "61-90").otherwise("90+"))


def ap_open_aging(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open payables per vendor in days-past-due buckets at ``as_of``."""
    inv = silver_invoices(spark, root).filter(
        F.upper("status").isin("OPEN", "APPROVED") & (F.col("amount") > 0) & F.col("vendor_id").isNotNull())
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    out = (inv.withColumn("bucket", aging_bucket(days, F.col("due_date")))
           .groupBy("vendor_id", "bucket")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("open_amount")))
    return conform(out, f"vendor_id string, bucket string, invoices bigint, open_amount {MONEY}")


def ap_orphan_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Payables vendor ids (trimmed) that appear in no vendor-master extract."""
    raw = read_table(spark, root, "ap_invoices").withColumn("vendor_id", strip_ws("vendor_id")) \
        .filter(F.col("vendor_id").isNotNull() & (F.col("vendor_id") != ""))
    known = (read_table(spark, root, "vendor_master")
             .select(strip_ws("vendor_id").alias("vendor_id")).distinct())
    orphans = raw.join(known, "vendor_id", "left_anti")
    out = orphans.groupBy("vendor_id").agg(
        F.count_distinct(strip_ws("invoice_id")).alias("invoices"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"))
    return conform(out, "vendor_id string, invoices bigint, rows bigint, first_landed timestamp")


def duplicate_invoice_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoices sharing vendor, amount and invoice date (possible duplicate payments)."""
    inv = silver_invoices(spark, root).filter(
        F.col("vendor_id").isNotNull() & F.col("amount").isNotNull() & F.col("invoice_date").isNotNull()
        & ~F.coalesce(F.upper("status") == "VOID", F.lit(False)))
    out = (inv.groupBy("vendor_id", "amount", "invoice_date")
           .agg(F.count_distinct("invoice_id").alias("invoices"),
                F.array_sort(F.collect_set("invoice_id")).alias("invoice_ids"))
           .filter(F.col("invoices") >= 2))
    return conform(out, "vendor_id string, amount decimal(18,2), invoice_date date, invoices bigint, "
                        "invoice_ids array<string>")


def top_vendors_by_spend(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` vendors by payables amount in each invoice month.

    The rank filter is planned as a per-partition group limit before the window's shuffle.
    """
    inv = silver_invoices(spark, root).filter(F.col("vendor_id").isNotNull() & F.col("invoice_date").isNotNull())
    spend = inv.groupBy(month_start("invoice_date").alias("month"), "vendor_id") \
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"))
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("vendor_id").asc())
    out = spend.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return conform(out, f"month date, rank int, vendor_id string, spend {MONEY}")


def ap_monthly_rollup(spark: SparkSession, root: str, invoices: DataFrame | None = None) -> DataFrame:
    """Invoice count and amount per vendor and invoice month, with the vendor's current name.

    ``invoices`` is the current invoice table, if it is built already.
    """
    invoices = silver_invoices(spark, root) if invoices is None else invoices
    inv = invoices.filter(F.col("vendor_id").isNotNull() & F.col("invoice_date").isNotNull())
    monthly = inv.groupBy("vendor_id", month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_total"))
    names = current_vendor_names(read_table(spark, root, "vendor_master"))
    out = monthly.join(names, "vendor_id", "left")
    return conform(out, f"vendor_id string, month date, vendor_name string, invoices bigint, amount_total {MONEY}")


def ap_payment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Judge every payables payment by what had landed of its invoice by the end of the payment date.

    ``findings`` lists what was wrong, and is empty for a payment in order: the invoice was unknown,
    not yet approved, voided after all approvals, or of another amount. Records that land later
    change nothing.
    """
    payments = (read_table(spark, root, "ap_settlements").filter("payment_date IS NOT NULL").dropDuplicates(["invoice_id"])
                .select("invoice_id", "entity_code", "payment_date", "paid_amount"))
    records = cleanse_invoices(read_table(spark, root, "ap_invoices")).select(
        F.col("invoice_id").alias("record_id"), "landed_at", F.struct(*INVOICE_VERSION_ORDER).alias("record"))
    known = payments.join(records, (F.col("invoice_id") == F.col("record_id"))
                          & (F.col("landed_at") < F.date_add("payment_date", 1).cast("timestamp")), "left")
    # The greatest struct is the latest record, ties broken as in the invoice table.
    decided = F.upper("record.status").isin("APPROVED", "VOID")
    judged = known.groupBy(*payments.columns).agg(F.max("record").alias("latest"),
                                                  F.max(F.when(decided, F.col("record"))).alias("decision"))
    is_known = F.col("latest").isNotNull()
    findings = F.array_compact(F.array(
        F.when(F.col("paid_amount") != F.col("latest.amount"), "amount_differs"),
        F.when(is_known & F.col("decision").isNull(), "not_approved"),
        F.when(~is_known, "unknown_invoice"),
        F.when(F.upper("decision.status") == "VOID", "voided")))
    out = judged.select("*", "latest.vendor_id", F.col("latest.amount").alias("amount_due"), findings.alias("findings"))
    return conform(out, "invoice_id string, entity_code string, vendor_id string, payment_date date, "
                        "paid_amount decimal(18,2), amount_due decimal(18,2), findings array<string>")
