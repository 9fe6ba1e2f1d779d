"""Controls and statements for the period close: completeness, duties, intercompany, load times.

Reports with one row for every month fill the gaps with zero rows before the monthly sums, so a
NULL entity or currency is a group like any other and no join has to find it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.text import clean_text, month_start
from finlake.operators.keys import conform, latest_per_key, scalar
from finlake.plans.ledger import MONEY, current_lines, flag_silver, silver_lines
from finlake.session import work_path
from finlake.sources.tables import materialize, read_table, write_table

SLA_DAYS = (dt.date(2024, 1, 1), dt.date(2024, 3, 30))


def comparable_code(column: str):
    """A code or user id as it is compared: trimmed, upper case, NULL when blank."""
    return F.upper(clean_text(column))


def every_month(monthly: DataFrame, keys: list[str], sums: list[str], last: dt.date | None = None) -> DataFrame:
    """Monthly ``sums`` per ``keys``, with zeros from a key's first month to ``last``, by default the last month of all."""
    last = last or scalar(monthly.agg(F.max("month")))
    gaps = monthly.groupBy(*keys).agg(F.min("month").alias("first")).select(
        *keys, F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return monthly.unionByName(gaps, allowMissingColumns=True).groupBy(*keys, "month").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))


def gl_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account for every landed ledger row, per landing.

    A row is without a key, superseded by another version of its line, quarantined or clean.
    """
    gl = read_table(spark, root, "gl_entries")
    landed = gl.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(F.col("journal_id").isNull()).alias("without_key"),
        F.sum("amount").alias("landed_amount"))
    is_clean = F.size("failed_rules") == 0
    current = flag_silver(current_lines(gl), read_table(spark, root, "chart_of_accounts")).groupBy("batch_id").agg(
        F.count_if(~is_clean).alias("quarantined"), F.count_if(is_clean).alias("clean"),
        F.sum(F.when(is_clean, F.col("amount"))).alias("clean_amount"))
    figures = ["landed", "without_key", "quarantined", "clean", "landed_amount", "clean_amount"]
    out = landed.unionByName(current, allowMissingColumns=True).groupBy("batch_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures))
    out = out.withColumn("superseded", F.expr("landed - without_key - quarantined - clean"))
    return conform(out, f"batch_id bigint, landed bigint, without_key bigint, superseded bigint, quarantined bigint, "
                        f"clean bigint, landed_amount {MONEY}, clean_amount {MONEY}")


def financial_statements(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Monthly income statement and balance sheet per entity, written as a keyed table."""
    chart = read_table(spark, root, "chart_of_accounts").select("account_code", F.lower("account_type").alias("type")).distinct()
    signs = {"revenue": -1, "expense": 1, "asset": 1, "liability": -1, "equity": -1}
    monthly = (silver_lines(spark, root).join(chart, "account_code")
               .groupBy("entity_code", month_start("posting_date").alias("month"))
               .agg(*(F.sum(F.when(F.col("type") == t, F.col("amount") * sign)).alias(t) for t, sign in signs.items())))
    monthly = every_month(materialize(monthly, work_path(spark, "gold", "statement_months")), ["entity_code"], list(signs))
    so_far = Window.partitionBy("entity_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = (monthly.withColumn("profit", F.col("revenue") - F.col("expense"))
           .withColumns({name: F.sum(c).over(so_far) for name, c in
                         {"assets": "asset", "liabilities": "liability", "equity": "equity", "retained": "profit"}.items()})
           .withColumn("imbalance", F.expr("assets - liabilities - equity - retained")))
    figures = ["revenue", "expense", "profit", "assets", "liabilities", "equity", "retained", "imbalance"]
    out = conform(out, "entity_code string, month date, " + ", ".join(f"{c} {MONEY}" for c in figures))
    return write_table(out, out_path or work_path(spark, "gold", "financial_statements"), keys=["entity_code", "month"])


def intercompany_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Balances of each pair of entities by month, their difference and the documents still open."""
    lines = read_table(spark, root, "intercompany_lines").dropDuplicates(["line_id"]).select(
        comparable_code("entity_code").alias("entity"), comparable_code("partner_entity").alias("partner"), comparable_code("currency").alias("currency"),
        "document_ref", "amount", month_start("posting_date").alias("month"))
    lines = lines.filter("amount is not null and month is not null and entity != partner")
    pair = ["entity_a", "entity_b", "currency"]
    documents = (lines.withColumns({"entity_a": F.least("entity", "partner"), "entity_b": F.greatest("entity", "partner")})
                 .groupBy(*pair, "document_ref", "month")
                 .agg(F.sum(F.when(F.col("entity") == F.col("entity_a"), F.col("amount"))).alias("balance_a"),
                      F.sum(F.when(F.col("entity") == F.col("entity_b"), F.col("amount"))).alias("balance_b"),
                      F.sum("amount").alias("net")))
    by_month = Window.partitionBy(*pair, "document_ref").orderBy("month")
    is_open = F.col("document_ref").isNotNull() & (F.sum("net").over(by_month) != 0)
    monthly = (documents.withColumn("open", is_open.cast("int"))
               .withColumn("open_documents", F.col("open") - F.lag("open", 1, 0).over(by_month))
               .groupBy(*pair, "month").agg(*(F.sum(c).alias(c) for c in ("balance_a", "balance_b", "open_documents"))))
    sums = ["balance_a", "balance_b", "open_documents"]
    monthly = every_month(materialize(monthly, work_path(spark, "gold", "intercompany_months")), pair, sums)
    so_far = Window.partitionBy(*pair).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = (monthly.withColumns({c: F.sum(c).over(so_far) for c in sums})
           .withColumn("difference", F.col("balance_a") + F.col("balance_b")).withColumn("matched", F.col("difference") == 0))
    return conform(out, f"entity_a string, entity_b string, currency string, month date, balance_a {MONEY}, "
                        f"balance_b {MONEY}, difference {MONEY}, matched boolean, open_documents bigint")


def journal_segregation_of_duties(spark: SparkSession, root: str) -> DataFrame:
    """Journals approved by their preparer, or posted by a user without rights to the entity."""
    lines = current_lines(read_table(spark, root, "gl_entries")).groupBy("journal_id", "entity_code").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).alias("debit_total"))
    approvals = read_table(spark, root, "journal_approvals").select(
        "journal_id", *(comparable_code(c).alias(c) for c in ("prepared_by", "approved_by", "posted_by")))
    own = approvals.filter("prepared_by = approved_by").select("journal_id", F.col("approved_by").alias("user_id")).distinct()
    posted = approvals.filter("posted_by is not null").select("journal_id", F.col("posted_by").alias("user_id")).distinct()
    rights = read_table(spark, root, "ledger_users").select(
        comparable_code("user_id").alias("user_id"), F.explode("entity_codes").alias("entity_code"))
    out = lines.join(own, "journal_id").withColumn("violation", F.lit("self_approved")).unionByName(
        lines.join(posted, "journal_id").join(rights, ["user_id", "entity_code"], "left_anti")
        .withColumn("violation", F.lit("outside_entity")))
    return conform(out, f"journal_id string, entity_code string, violation string, user_id string, lines bigint, debit_total {MONEY}")


def source_load_sla(spark: SparkSession, root: str, days: tuple[dt.date, dt.date] = SLA_DAYS) -> DataFrame:
    """Whether each source's raw load finished before its agreed time, per agreed day."""
    first, last = (F.lit(day) for day in days)
    later = F.lead("valid_from").over(Window.partitionBy("source_id").orderBy("valid_from"))
    agreed = (read_table(spark, root, "load_schedule").distinct()
              .withColumn("from", F.greatest("valid_from", first)).withColumn("to", F.least(F.date_sub(later, 1), last))
              .filter(F.col("valid_from").isNotNull() & (F.col("from") <= F.col("to")))
              .withColumn("day", F.explode(F.sequence("from", "to")))
              .filter(F.array_contains("weekdays", F.weekday("day") + 1))
              .select("source_id", "day", F.expr("timestampadd(MINUTE, due_minute, cast(day as timestamp))").alias("due_at")))
    finished = (read_table(spark, root, "run_events").filter("layer = 'bronze' and status = 'success'")
                .groupBy("source_id", F.to_date("start_time").alias("day")).agg(F.min("end_time").alias("finished_at")))
    out = agreed.join(finished, ["source_id", "day"], "left").withColumn("status", F.expr(
        "case when finished_at is null then 'missed' when finished_at <= due_at then 'on_time' else 'late' end"))
    late = (F.unix_micros("finished_at") - F.unix_micros("due_at")) / 60e6
    return conform(out.withColumn("minutes_late", F.when(F.col("status") == "late", late)),
                   "source_id string, day date, due_at timestamp, finished_at timestamp, status string, minutes_late double")


def published_rates(rates: DataFrame) -> DataFrame:
    """``from_currency, to_currency, source_date, rate``: the last published rate of each pair and day."""
    rates = rates.filter("rate > 0 and rate_date is not null").select(
        comparable_code("from_currency").alias("from_currency"), comparable_code("to_currency").alias("to_currency"),
        F.col("rate_date").alias("source_date"), "rate", "published_at")
    return latest_per_key(rates, ["from_currency", "to_currency", "source_date"], ["published_at", "rate"])


def rates_by_day(published: DataFrame, last_day: F.Column) -> DataFrame:
    """``published`` with a row for every day (``rate_date``) until the pair's next rate; its last one holds through ``last_day``."""
    following = F.lead("source_date").over(Window.partitionBy("from_currency", "to_currency").orderBy("source_date"))
    return published.withColumn("until", F.coalesce(F.date_sub(following, 1), last_day)).withColumn(
        "rate_date", F.explode(F.sequence("source_date", "until")))


def fx_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """One exchange rate per currency pair and calendar day; days without one keep the last rate."""
    out = rates_by_day(published_rates(read_table(spark, root, "fx_rates")), F.col("source_date"))
    return conform(out, "from_currency string, to_currency string, rate_date date, rate decimal(12,8), source_date date")
