"""Ledger reports across currencies: amounts converted at the rate of their day, and revalued at month ends.

A rate holds until the pair's next one. Rates are joined by pair and day, which is an equality, so a
ledger of any size needs no range join; the table of rates is small and Spark broadcasts it by its
size. Products are exact decimals, rounded half away from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.text import month_start
from finlake.operators.keys import conform, scalar
from finlake.plans.close_controls import comparable_code, every_month, published_rates, rates_by_day
from finlake.plans.ledger import MONEY, silver_lines
from finlake.session import work_path
from finlake.sources.tables import materialize, read_table

GROUP_CURRENCY = "USD"


def with_rate(lines: DataFrame, rates: DataFrame, currency: str, wanted: str, day: str, name: str = "rate") -> DataFrame:
    """``lines`` with the rate from ``currency`` to ``wanted`` on ``day`` (all column names).

    Currencies are compared as they are. The rate is 1 between equal ones, and NULL without a
    currency, a day or a published rate until then. Pairs are never inverted or chained.
    """
    published = published_rates(rates)
    last = F.lit(scalar(published.agg(F.max("source_date")))).cast("date")
    daily = rates_by_day(published, last).select(
        F.col("from_currency").alias("__from"), F.col("to_currency").alias("__to"), F.col("rate_date").alias("__day"),
        F.col("rate").alias("__rate"))
    pair = (F.col(currency) == F.col("__from")) & (F.col(wanted) == F.col("__to"))
    known = F.when(F.col(day).isNotNull(), F.least(F.col(day), last))
    joined = lines.join(daily, pair & (known == F.col("__day")), "left")
    rate = F.when((F.col(currency) == F.col(wanted)) & F.col(day).isNotNull(), F.lit(1)).otherwise(F.col("__rate"))
    return joined.withColumn(name, rate.cast("decimal(12,8)")).drop("__from", "__to", "__day", "__rate")


def converted(amount: Column, rate: Column) -> Column:
    """``amount`` times ``rate`` in cents; exact for amounts below 10 ** 23."""
    return F.round(amount.cast("decimal(25,2)") * rate, 2)


def group_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trial balance of all entities together, in US dollars.

    Lines without a currency or rate stay out of the sums and are counted as ``untranslated``.
    """
    lines = silver_lines(spark, root).withColumns({"currency": comparable_code("currency"), "wanted": F.lit(GROUP_CURRENCY)})
    lines = with_rate(lines, read_table(spark, root, "fx_rates"), "currency", "wanted", "posting_date")
    usd = converted(F.col("amount"), F.col("rate"))
    # Entities first: their number per account and month is then a count of rows.
    by_entity = lines.groupBy("account_code", month_start("posting_date").alias("month"), "entity_code").agg(
        F.sum(F.greatest(usd, F.lit(0))).alias("debit"), F.sum(-F.least(usd, F.lit(0))).alias("credit"),
        F.count_if(F.col("rate").isNull()).alias("untranslated"))
    monthly = by_entity.groupBy("account_code", "month").agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.count("entity_code").alias("entities"),
        F.sum("untranslated").alias("untranslated"))
    sums = ["debit", "credit", "entities", "untranslated"]
    monthly = every_month(materialize(monthly, work_path(spark, "gold", "group_months")), ["account_code"], sums)
    so_far = Window.partitionBy("account_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = (monthly.withColumn("closing", F.sum(F.col("debit") - F.col("credit")).over(so_far))
           .withColumn("opening", F.expr("closing - debit + credit")))
    return conform(out, f"account_code string, month date, opening {MONEY}, debit {MONEY}, credit {MONEY}, closing {MONEY}, "
                        f"entities bigint, untranslated bigint")


def gl_fx_revaluation(spark: SparkSession, root: str) -> DataFrame:
    """Month-end revaluation of asset and liability balances kept in another currency than the entity's own.

    Each balance is held twice, in its currency and in the base currency at the rates of the posting
    days; the gain or loss is what the month's last rate makes of the first over the second.
    """
    rates = read_table(spark, root, "fx_rates")
    accounts = (read_table(spark, root, "chart_of_accounts").filter(F.lower("account_type").isin("asset", "liability"))
                .select("account_code", F.lit(True).alias("revalued")))
    entities = read_table(spark, root, "entities").select("entity_code", comparable_code("base_currency").alias("base_currency"))
    lines = (silver_lines(spark, root).withColumn("currency", comparable_code("currency"))
             .join(accounts, "account_code", "left").join(entities, "entity_code", "left"))
    lines = with_rate(lines, rates, "currency", "base_currency", "posting_date")
    # All other lines count only for the last month: they become one group without keys.
    keys = ["entity_code", "account_code", "currency", "base_currency"]
    taken = F.coalesce(F.col("revalued") & (F.col("currency") != F.col("base_currency")) & F.col("rate").isNotNull(), F.lit(False))
    monthly = lines.groupBy(*(F.when(taken, F.col(c)).alias(c) for c in keys), month_start("posting_date").alias("month")).agg(
        F.sum("amount").alias("balance"), F.sum(converted(F.col("amount"), F.col("rate"))).alias("booked_base"))
    monthly = materialize(monthly, work_path(spark, "gold", "foreign_months"))
    sums = ["balance", "booked_base"]
    months = every_month(monthly.filter("currency is not null"), keys, sums, scalar(monthly.agg(F.max("month"))))
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = months.withColumns({c: F.sum(c).over(so_far) for c in sums}).withColumn("month_end", F.last_day("month"))
    out = (with_rate(balances, rates, "currency", "base_currency", "month_end")
           .withColumn("revalued_base", converted(F.col("balance"), F.col("rate")))
           .withColumn("gain_loss", F.expr("revalued_base - booked_base")))
    return conform(out, f"entity_code string, account_code string, currency string, month date, base_currency string, balance {MONEY}, "
                        f"booked_base {MONEY}, rate decimal(12,8), revalued_base {MONEY}, gain_loss {MONEY}")
