"""Rollups of a cleaned ledger and an invoice table that are built already, without the landed rows."""

import datetime as dt
from decimal import Decimal

from finlake.plans import ledger, payables
from finlake.plans.vendors import VENDOR_DDL

DAY = dt.date(2024, 1, 5)


def test_ledger_rollups_read_the_built_ledger(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("01010", "asset", "D")], "account_code string, account_type string, normal_balance string") \
        .write.parquet(f"{root}/chart_of_accounts.parquet")
    lines = spark.createDataFrame([("US01", "01010", Decimal(7), DAY), ("US01", "01010", Decimal(-2), DAY)],
                                  "entity_code string, account_code string, amount decimal(18,2), posting_date date")
    month = ledger.gl_monthly_rollup(spark, root, f"{root}/monthly", lines).first()
    assert (month.lines, month.debit, month.credit, month.net) == (2, 7, 2, 5)
    balance = ledger.trial_balance(spark, root, lines).collect()
    assert [(r.month, r.opening, r.closing) for r in balance] == [(dt.date(2024, 1, 1), 0, 5)]


def test_payables_rollup_reads_the_built_invoices(spark, tmp_path):
    spark.createDataFrame([("V1", "Acme")], "vendor_id string, vendor_name string") \
        .selectExpr("*", *[f"CAST(NULL AS {kind}) AS {name}" for name, kind in (c.strip().split(" ") for c in VENDOR_DDL.split(",")[2:])]) \
        .write.parquet(f"{tmp_path}/vendor_master.parquet")
    invoices = spark.createDataFrame([("V1", DAY, Decimal(3)), ("V1", DAY, None)], "vendor_id string, invoice_date date, amount decimal(18,2)")
    rows = payables.ap_monthly_rollup(spark, str(tmp_path), invoices).collect()
    assert [(r.vendor_id, r.vendor_name, r.invoices, r.amount_total) for r in rows] == [("V1", "Acme", 2, 3)]
