"""Treasury: the JSON-lines bank feed parsed into transactions, quarantine, drift and cash reports.

Each feed line is parsed once with ``from_json`` against the declared transaction schema; a
line is kept only when its trimmed text is one complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.json import is_json_object, json_type_name, object_fields
from finlake.functions.text import month_start, strict_iso_date, strip_ws
from finlake.operators.keys import conform
from finlake.sources.tables import read_table

PAYLOAD_SCHEMA = ("txn_id string, account string, booked string, amount string, currency string, ref string, "
                  "counterparty struct<name: string, id: string>, memo string, tags array<string>, "
                  "category string")
TXN_DDL = ("txn_id string, account string, booked date, amount decimal(18,2), currency string, ref string, "
           "counterparty_name string, counterparty_id string, memo string, tags array<string>, category string")
RAW_TXN_DDL = TXN_DDL + ", _source_file string, _line_no int, _load_id bigint"
MONEY = "decimal(28,2)"


def parse_bank_lines(lines: DataFrame, others: dict[str, str] | None = None) -> DataFrame:
    """Typed transactions from valid feed lines, with lineage and ``batch_id``.

    ``others`` names further fields of the feed and the text column that each becomes; lists and
    objects stay JSON.

    ``booked`` becomes a date only from YYYY-MM-DD text; ``amount`` accepts a JSON number or a
    numeric string. Text values are kept exactly.
    """
    valid = lines.filter(is_json_object("payload"))
    p = F.from_json(strip_ws("payload"), PAYLOAD_SCHEMA)
    fields = object_fields("payload") if others else F.lit(None)
    parsed = valid.select(p.alias("p"), fields.alias("f"), "source_file", "line_no", "batch_id")
    text = [F.try_variant_get(F.try_element_at("f", F.lit(field)), "$", "string").alias(column) for field, column in (others or {}).items()]
    return parsed.select(
        F.col("p.txn_id").alias("txn_id"), F.col("p.account").alias("account"),
        strict_iso_date(F.col("p.booked")).alias("booked"),
        F.col("p.amount").try_cast("decimal(18,2)").alias("amount"),
        F.col("p.currency").alias("currency"), F.col("p.ref").alias("ref"),
        F.col("p.counterparty.name").alias("counterparty_name"),
        F.col("p.counterparty.id").alias("counterparty_id"),
        F.col("p.memo").alias("memo"), F.col("p.tags").alias("tags"), F.col("p.category").alias("category"), *text,
        F.col("source_file").alias("_source_file"), F.col("line_no").alias("_line_no"),
        F.col("batch_id").alias("_load_id"), "batch_id")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that are empty or not one complete JSON object, with the reason."""
    empty = strip_ws(F.coalesce("payload", F.lit(""))) == ""
    bad = lines.filter(~is_json_object("payload"))
    return bad.select("source_file", "line_no", "batch_id",
                      F.when(empty, "empty").otherwise("invalid").alias("reason"),
                      F.length("payload").alias("payload_chars"), "payload")


def corrupt_bank_lines(spark: SparkSession, root: str) -> DataFrame:
    return conform(bad_lines(read_table(spark, root, "bank_lines")),
                   "source_file string, line_no int, batch_id bigint, reason string, payload_chars int")


def unique_transactions(txns: DataFrame) -> DataFrame:
    """One row per txn id: its first line by (batch_id, source file, line number)."""
    w = Window.partitionBy("txn_id").orderBy("batch_id", "_source_file", "_line_no")
    return (txns.filter(F.col("txn_id").isNotNull())
            .withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank"))


def bank_transactions(spark: SparkSession, root: str) -> DataFrame:
    return parse_bank_lines(read_table(spark, root, "bank_lines"))


def bank_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level JSON field: first and last batch seen, lines carrying it and its JSON types."""
    lines = read_table(spark, root, "bank_lines").filter(is_json_object("payload"))
    fields = lines.select("batch_id", F.explode(object_fields("payload")).alias("field_name", "value"))
    out = fields.groupBy("field_name").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set(json_type_name(F.col("value")))).alias("json_types"))
    return conform(out, "field_name string, first_batch bigint, last_batch bigint, lines bigint, "
                        "json_types array<string>")


def bank_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily inflow, outflow, net and running balance per bank account."""
    txns = unique_transactions(bank_transactions(spark, root)) \
        .filter(F.col("booked").isNotNull() & F.col("amount").isNotNull())
    amt = F.col("amount")
    daily = txns.groupBy("account", "booked").agg(
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).alias("inflow"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).alias("outflow"))
    w = Window.partitionBy("account").orderBy("booked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (daily.withColumn("net", F.col("inflow") + F.col("outflow"))
           .withColumn("running_balance", F.sum("net").over(w)))
    return conform(out, f"account string, booked date, inflow {MONEY}, outflow {MONEY}, net {MONEY}, "
                        f"running_balance {MONEY}")


def bank_receipt_match(spark: SparkSession, root: str) -> DataFrame:
    """Match receipts to bank credits by reference; flag mismatches and unmatched items."""
    credits = unique_transactions(bank_transactions(spark, root)).filter(F.col("amount") > 0)
    by_ref = (credits.filter(F.col("ref").isNotNull())
              .groupBy("ref").agg(F.min_by(F.struct("txn_id", "amount"), F.col("txn_id")).alias("c")))
    receipts = read_table(spark, root, "cash_receipts").dropDuplicates(["receipt_id"])
    matched = (receipts.join(by_ref, receipts["bank_ref"] == by_ref["ref"], "left")
               .select("receipt_id", F.col("c.txn_id").alias("txn_id"),
                       F.col("amount").alias("receipt_amount"), F.col("c.amount").alias("bank_amount")))
    matched = matched.withColumn(
        "status", F.when(F.col("txn_id").isNull(), "no_bank_line")
        .when(F.col("receipt_amount").isNull() | (F.col("receipt_amount") != F.col("bank_amount")), "amount_mismatch")
        .otherwise("matched"))
    used = matched.filter(F.col("txn_id").isNotNull()).select("txn_id").distinct()
    unmatched = (credits.join(used, "txn_id", "left_anti")
                 .select(F.lit(None).cast("bigint").alias("receipt_id"), "txn_id",
                         F.lit("no_receipt").alias("status"),
                         F.lit(None).cast("decimal(18,2)").alias("receipt_amount"),
                         F.col("amount").alias("bank_amount")))
    out = matched.unionByName(unmatched)
    return conform(out, "receipt_id bigint, txn_id string, status string, receipt_amount decimal(18,2), "
                        "bank_amount decimal(18,2)")


def approx_distinct_counterparties(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counterparties per bank account and booking month (HyperLogLog++)."""
    txns = bank_transactions(spark, root).filter(F.col("booked").isNotNull())
    out = txns.groupBy("account", month_start("booked").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("counterparty_name", rsd).alias("approx_counterparties"))
    return conform(out, "account string, month date, transactions bigint, approx_counterparties bigint")
