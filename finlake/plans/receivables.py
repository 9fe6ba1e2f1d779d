"""Receivables: current invoices, cash application, aging, DSO and customer payment behaviour.

Receipts are applied to invoices by invoice id; the running paid total of an invoice is a
window over that invoice's receipts only, so no window partition grows with a customer's size.
Unapplied receipts (NULL or unknown invoice id) are removed before any keyed step, so they never
gather into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.text import month_start, strip_ws
from finlake.operators.keys import conform, latest_per_key
from finlake.plans.payables import aging_bucket
from finlake.sources.tables import read_table

AR_COLUMNS = ["invoice_id", "customer_id", "customer_name", "entity_code", "amount", "currency",
              "invoice_date", "due_date", "terms_days", "source_file", "landed_at", "batch_id"]
# Order that picks the current landing of a receivables invoice.
AR_VERSION_ORDER = ["landed_at", "amount", "invoice_id", "customer_id", "customer_name", "entity_code",
                    "currency", "invoice_date", "due_date", "terms_days", "source_file", "batch_id"]
MONEY = "decimal(28,2)"
AS_OF = dt.date(2024, 3, 30)
DSO_MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def current_ar_invoices(ar: DataFrame) -> DataFrame:
    """One row per invoice id: its latest landing."""
    return latest_per_key(ar.select(*AR_COLUMNS), ["invoice_id"], AR_VERSION_ORDER)


def unique_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt id (rows sharing an id are copies)."""
    return receipts.dropDuplicates(["receipt_id"])


def ar_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and amount per customer and invoice month, with the customer's latest name."""
    ar = read_table(spark, root, "ar_invoices")
    inv = current_ar_invoices(ar)
    monthly = inv.groupBy("customer_id", month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount_total"))
    name = strip_ws("customer_name")
    names = ar.groupBy("customer_id").agg(
        F.max_by(name, F.struct(F.col("landed_at"), name)).alias("customer_name"))
    out = monthly.join(names, "customer_id", "left")
    return conform(out, f"customer_id string, month date, customer_name string, invoices bigint, "
                        f"amount_total {MONEY}")


def apply_cash(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per invoice: receipts applied, amount applied, open amount, status and date fully paid.

    ``paid_date`` is the receipt date at which the running total, in receipt date then receipt
    id order, first reaches the invoice amount.
    """
    inv = invoices.select("invoice_id", "customer_id", "entity_code", "invoice_date", "due_date", "amount")
    applied_rows = (receipts.filter(F.col("amount").isNotNull() & F.col("invoice_id").isNotNull())
                    .select("invoice_id", "receipt_id", "receipt_date", F.col("amount").alias("r_amount"))
                    .join(inv.select("invoice_id", F.col("amount").alias("i_amount")), "invoice_id"))
    w = (Window.partitionBy("invoice_id").orderBy("receipt_date", "receipt_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = applied_rows.withColumn("__paid", F.sum("r_amount").over(w))
    per_invoice = running.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("r_amount").alias("applied"),
        F.min(F.when(F.col("__paid") >= F.col("i_amount"), F.col("receipt_date"))).alias("__reached"))
    out = (inv.join(per_invoice, "invoice_id", "left")
           .withColumn("receipts", F.coalesce("receipts", F.lit(0)))
           .withColumn("applied", F.coalesce("applied", F.lit(0)))
           .withColumn("open_amount", F.col("amount") - F.col("applied"))
           .withColumn("status", F.when(F.col("amount") <= 0, "credit")
                       .when(F.col("receipts") == 0, "unpaid")
                       .when(F.col("applied") >= F.col("amount"), "paid")
                       .otherwise("partial"))
           .withColumn("paid_date", F.when(F.col("status") == "paid", F.col("__reached"))))
    return conform(out, f"invoice_id string, customer_id string, entity_code string, invoice_date date, "
                        f"due_date date, amount decimal(18,2), receipts bigint, applied {MONEY}, "
                        f"open_amount {MONEY}, status string, paid_date date")


def cash_application(spark: SparkSession, root: str) -> DataFrame:
    inv = current_ar_invoices(read_table(spark, root, "ar_invoices"))
    return apply_cash(inv, unique_receipts(read_table(spark, root, "cash_receipts")))


def ar_aging(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open receivables per customer in days-past-due buckets at ``as_of``."""
    inv = current_ar_invoices(read_table(spark, root, "ar_invoices")).filter(F.col("invoice_date") <= F.lit(as_of))
    rec = unique_receipts(read_table(spark, root, "cash_receipts")).filter(F.col("receipt_date") <= F.lit(as_of))
    applied = apply_cash(inv, rec).filter(F.col("open_amount") > 0)
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    out = (applied.withColumn("bucket", aging_bucket(days, F.col("due_date")))
           .groupBy("customer_id", "bucket")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("open_amount").alias("open_amount")))
    return conform(out, f"customer_id string, bucket string, invoices bigint, open_amount {MONEY}")


def dso_by_month(spark: SparkSession, root: str, months: list[dt.date] = DSO_MONTHS) -> DataFrame:
    """Days sales outstanding per entity and month.

    Each invoice and each applied receipt is expanded over the (few) report months whose end it
    precedes, so sales and ending receivables come from one grouped aggregation.
    """
    inv = current_ar_invoices(read_table(spark, root, "ar_invoices"))
    rec = unique_receipts(read_table(spark, root, "cash_receipts")).filter(F.col("amount").isNotNull())
    month_arr = F.array(*[F.lit(m) for m in months])
    inv_m = inv.select("entity_code", "invoice_date", "amount", F.explode(month_arr).alias("month"))
    month_end = F.last_day("month")
    inv_rows = inv_m.select(
        "entity_code", "month",
        F.when(month_start("invoice_date") == F.col("month"), F.col("amount")).alias("sales_part"),
        F.when(F.col("invoice_date") <= month_end, F.col("amount")).alias("ar_part"))
    applied = (rec.select("invoice_id", "receipt_date", F.col("amount").alias("r_amount"))
               .join(inv.select("invoice_id", "entity_code", "invoice_date"), "invoice_id"))
    rec_rows = (applied.select("entity_code", "invoice_date", "receipt_date", "r_amount",
                               F.explode(month_arr).alias("month"))
                .select("entity_code", "month", F.lit(None).cast("decimal(18,2)").alias("sales_part"),
                        F.when((F.col("invoice_date") <= month_end) & (F.col("receipt_date") <= month_end),
                               -F.col("r_amount")).alias("ar_part")))
    sums = inv_rows.unionByName(rec_rows).groupBy("entity_code", "month").agg(
        F.coalesce(F.sum("sales_part"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("ar_part"), F.lit(0)).alias("ending_ar"))
    out = sums.withColumn("dso", F.when(F.col("sales") > 0,
                                        F.col("ending_ar").cast("double") / F.col("sales").cast("double")
                                        * F.dayofmonth(F.last_day("month"))))
    return conform(out, f"entity_code string, month date, sales {MONEY}, ending_ar {MONEY}, dso double")


def customer_payment_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: invoices, paid invoices, mean days to pay, mean days late, share paid late."""
    per_inv = cash_application(spark, root).filter(F.col("amount") > 0)
    paid = F.col("status") == "paid"
    late_known = paid & F.col("due_date").isNotNull()
    out = per_inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(paid).alias("paid"),
        F.avg(F.when(paid, F.datediff("paid_date", "invoice_date"))).alias("mean_days_to_pay"),
        F.avg(F.when(late_known, F.datediff("paid_date", "due_date"))).alias("mean_days_late"),
        F.avg(F.when(late_known, F.when(F.col("paid_date") > F.col("due_date"), 1.0).otherwise(0.0)))
        .alias("share_late"))
    return conform(out, "customer_id string, invoices bigint, paid bigint, mean_days_to_pay double, "
                        "mean_days_late double, share_late double")


def unapplied_cash(spark: SparkSession, root: str) -> DataFrame:
    """Receipts that cannot be applied to a known receivables invoice, with the reason."""
    rec = unique_receipts(read_table(spark, root, "cash_receipts"))
    known = read_table(spark, root, "ar_invoices").select("invoice_id").distinct()
    no_ref = rec.filter(F.col("invoice_id").isNull()).withColumn("reason", F.lit("no_invoice_ref"))
    unknown = (rec.filter(F.col("invoice_id").isNotNull()).join(known, "invoice_id", "left_anti")
               .withColumn("reason", F.lit("unknown_invoice")))
    out = no_ref.unionByName(unknown)
    return conform(out, "receipt_id bigint, customer_id string, amount decimal(18,2), receipt_date date, "
                        "reason string")
