"""Currency conversion on small made-up rates and lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from finlake.plans.group_currency import converted, with_rate

D = lambda day: dt.date(2024, 1, day)
RATES = [(" eur", "USD", D(5), Decimal("1.10000000"), 1), ("EUR", "usd", D(5), Decimal("1.20000000"), 2),
         ("EUR", "USD", D(9), None, 3), ("EUR", "USD", D(10), Decimal("0.50500000"), 3), ("EUR", "USD", D(12), Decimal("0"), 3),
         ("GBP", "USD", D(20), Decimal("2.00000000"), 1)]
LINES = [("EUR", D(4), None), ("EUR", D(5), "1.2"), ("EUR", D(9), "1.2"), ("EUR", D(11), "0.505"), ("EUR", D(31), "0.505"),
         ("USD", D(1), "1"), ("USD", None, None), ("EUR", None, None), (None, D(11), None), ("GBP", D(19), None), ("GBP", D(31), "2"), ("JPY", D(9), None)]


def test_rate_of_the_day(spark):
    rates = spark.createDataFrame(RATES, "from_currency string, to_currency string, rate_date date, rate decimal(12,8), published_at int")
    lines = spark.createDataFrame([(i, *line) for i, line in enumerate(LINES)], "i int, c string, d date, expected string").withColumn("w", F.lit("USD"))
    rows = with_rate(lines, rates, "c", "w", "d").collect()
    assert len(rows) == len(LINES)
    assert {r.i: r.rate for r in rows} == {i: x and Decimal(x) for i, (_, _, x) in enumerate(LINES)}
    assert {r.rate for r in with_rate(lines, rates.limit(0), "c", "w", "d").collect()} == {None, Decimal(1)}


def test_half_cents_round_away_from_zero(spark):
    amounts = [("1.00", "1.01"), ("-1.00", "-1.01"), ("99999999999999999999999.99", "100499999999999999999999.99")]
    rows = spark.createDataFrame([(Decimal(a), e) for a, e in amounts], "a decimal(28,2), e string").select(
        converted(F.col("a"), F.lit(Decimal("1.00500000")).cast("decimal(12,8)")).alias("x"), "e").collect()
    assert [r.x for r in rows] == [Decimal(r.e) for r in rows]
