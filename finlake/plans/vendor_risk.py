"""Reports joining payables to the vendor dimension: point-in-time attributes and bank changes.

These are range joins (a time inside a version's validity, or inside 30 days after a change).
They are planned as an equi-join on vendor id plus a range filter: a vendor has only a few
versions or changes, so the join never pairs an invoice with many rows. The vendor side is
broadcast after a size check; otherwise adaptive execution splits the hot vendor's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.operators.keys import conform
from finlake.operators.scd import change_events
from finlake.plans.payables import silver_invoices
from finlake.plans.vendors import TRACKED, extract_times, reduce_extracts, vendor_scd2_frame
from finlake.sources.tables import read_table

MONEY = "decimal(28,2)"


def vendor_as_of_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Each current invoice with the vendor attributes valid when the invoice first landed."""
    inv = silver_invoices(spark, root).select("invoice_id", "vendor_id", "first_landed")
    versions = (vendor_scd2_frame(read_table(spark, root, "vendor_master")).select(
        F.col("vendor_id").alias("__vid"), "vendor_name", "payment_terms", "status", "bank_account",
        "valid_from", "valid_to"))
    cond = ((inv["vendor_id"] == versions["__vid"]) & (versions["valid_from"] <= inv["first_landed"])
            & (versions["valid_to"].isNull() | (inv["first_landed"] < versions["valid_to"])))
    out = inv.join(versions, cond, "left")
    return conform(out, "invoice_id string, vendor_id string, first_landed timestamp, vendor_name string, "
                        "payment_terms string, status string, bank_account string")


def bank_account_changes(vm: DataFrame) -> DataFrame:
    """Vendor bank-account changes between consecutive extracts, with old and new account."""
    reduced = reduce_extracts(vm)
    times = extract_times(vm)
    events = change_events(reduced, times, "vendor_id", "batch_id", TRACKED)
    changes = events.filter((F.col("change") == "update") & F.array_contains("changed_columns", "bank_account"))
    new = reduced.select("vendor_id", "batch_id", F.col("bank_account").alias("new_bank_account"))
    # Each extract paired with the one before it (the extract list is small).
    prev_batch = (times.select(
        "batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")).alias("__prev")))
    old = (reduced.select("vendor_id", F.col("batch_id").alias("__prev"), F.col("bank_account").alias("old_bank_account"))
           .join(prev_batch, "__prev").drop("__prev"))
    return (changes.join(times, "batch_id").withColumnRenamed("extract_at", "changed_at")
            .join(new, ["vendor_id", "batch_id"]).join(old, ["vendor_id", "batch_id"]))


def vendor_bank_changes(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Bank-account changes with the invoices that first landed within ``window_days`` after."""
    changes = bank_account_changes(read_table(spark, root, "vendor_master")).select(
        "vendor_id", "batch_id", "changed_at", "old_bank_account", "new_bank_account")
    inv = silver_invoices(spark, root).select(F.col("vendor_id").alias("__vid"), "first_landed", "amount")
    small = changes.select("vendor_id", "batch_id", "changed_at")
    cond = ((inv["__vid"] == small["vendor_id"]) & (inv["first_landed"] >= small["changed_at"])
            & (inv["first_landed"] < small["changed_at"] + F.expr(f"INTERVAL {int(window_days)} DAYS")))
    hits = (inv.join(small, cond).groupBy("vendor_id", "batch_id")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount_total")))
    out = (changes.join(hits, ["vendor_id", "batch_id"], "left")
           .withColumn("invoices", F.coalesce("invoices", F.lit(0)))
           .withColumn("amount_total", F.coalesce("amount_total", F.lit(0))))
    return conform(out, f"vendor_id string, batch_id bigint, changed_at timestamp, old_bank_account string, "
                        f"new_bank_account string, invoices bigint, amount_total {MONEY}")
