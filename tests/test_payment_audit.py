"""Payments judged by the invoice records of their day, on small made-up invoices."""

import datetime as dt
from decimal import Decimal

from finlake.plans.payables import ap_payment_audit
from finlake.streaming.payables_stream import RAW_AP_DDL


def test_findings_follow_what_was_known(spark, scratch):
    def record(invoice, day, status, amount="10.00", hour=6):
        landed = dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
        return (invoice, "V1", None, "2024-01-01", None, amount, "USD", status, None, "f", landed, day)

    records = [record("fine", 2, " approved "), record("fine", 11, "VOID", "99"),       # lands after the payment
               record("early", 2, "OPEN"), record("early", 11, "APPROVED"),
               record("last hour", 10, "APPROVED", hour=23),
               record("void", 2, "APPROVED"), record("void", 3, "Void"), record("void", 4, "OPEN", "12"),
               record("again", 2, "VOID"), record("again", 3, "APPROVED"), record("again", 3, "APPROVED"),
               record("late", 11, "APPROVED"), record(None, 2, "APPROVED"), record("no amount", 2, "APPROVED", "x")]
    paid = [(i, "E1", dt.date(2024, 1, 10), Decimal("10.00")) for i in
            ("fine", "fine", "early", "last hour", "void", "again", "late", "no amount")] + [("unpaid", "E1", None, None)]
    spark.createDataFrame(records, RAW_AP_DDL).write.parquet(f"{scratch}/ap_invoices.parquet")
    spark.createDataFrame(paid, "invoice_id string, entity_code string, payment_date date, paid_amount decimal(18,2)").write.parquet(
        f"{scratch}/ap_settlements.parquet")
    rows = ap_payment_audit(spark, scratch).collect()
    assert len(rows) == 7
    assert {r.invoice_id: r.findings for r in rows} == {
        "fine": [], "early": ["not_approved"], "last hour": [], "void": ["amount_differs", "voided"], "again": [],
        "late": ["unknown_invoice"], "no amount": []}
