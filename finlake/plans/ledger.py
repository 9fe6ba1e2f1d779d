"""General ledger: current lines, the cleaned (silver) ledger and the reports built on it.

The hot clearing account holds about a tenth of all lines, so every per-account figure here is
a hash aggregation (partial aggregation map-side, no skewed reducer) and per-line scores join
the lines to small per-account statistics instead of using a window over the account.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.text import clean_text, month_start, strip_ws
from finlake.operators.history import current_in, with_validity
from finlake.operators.keys import column_names, conform, latest_per_key, scalar
from finlake.operators.quality import checks_for, quality_report
from finlake.plans.control import expand_rules
from finlake.session import work_path
from finlake.sources.tables import materialize, read_table, write_table

GL_DDL = ("journal_id string, line_no int, entity_code string, account_code string, cost_center string, "
          "amount decimal(18,2), currency string, posting_date date, description string, "
          "source_file string, landed_at timestamp, batch_id bigint")
GL_COLUMNS = column_names(GL_DDL)
LINE_KEY = ["journal_id", "line_no"]
# Order that picks the current version of a journal line: latest landing, then greatest values.
LINE_VERSION_ORDER = ["landed_at", "amount", "description", "journal_id", "line_no", "entity_code",
                      "account_code", "cost_center", "currency", "posting_date", "source_file", "batch_id"]
TRIMMED_CODES = ["account_code", "entity_code", "cost_center", "currency", "description"]
AMOUNT_LIMIT = 9999999
CLEARING_ACCOUNTS = ["01010", "01011", "01012"]
MONEY = "decimal(28,2)"


def current_lines(gl: DataFrame) -> DataFrame:
    """The latest version of each journal line; rows without a journal id are dropped."""
    return latest_per_key(gl.filter(F.col("journal_id").isNotNull()), LINE_KEY, LINE_VERSION_ORDER)


def dedupe_gl_lines(spark: SparkSession, root: str) -> DataFrame:
    return conform(current_lines(read_table(spark, root, "gl_entries")), GL_DDL)


def chart_codes(chart: DataFrame) -> DataFrame:
    """Distinct chart account codes."""
    return chart.select(F.col("account_code").alias("__chart_code")).distinct()


def split_silver(lines: DataFrame, chart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean current lines and split them into (accepted, quarantined).

    Codes and text are trimmed and blanks become NULL. A line is quarantined when its account is
    missing or not in the chart, its amount is missing or outside the allowed range, or its
    posting date is missing. Quarantined lines carry the names of the rules they failed.
    """
    flagged = flag_silver(lines, chart)
    ok = flagged.filter(F.size("failed_rules") == 0).select(*GL_COLUMNS)
    bad = flagged.filter(F.size("failed_rules") > 0).select(*GL_COLUMNS, "failed_rules")
    return ok, bad


def flag_silver(lines: DataFrame, chart: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned current lines with ``failed_rules``: the quarantine rules each line breaks.

    ``others`` names columns of ``lines`` to keep besides those of the ledger.
    """
    cleaned = lines
    for c in TRIMMED_CODES:
        cleaned = cleaned.withColumn(c, clean_text(c))
    codes = chart_codes(chart)
    joined = cleaned.join(codes, cleaned["account_code"] == codes["__chart_code"], "left")
    failed = F.filter(F.array(
        F.when(F.col("account_code").isNull(), F.lit("account_missing")),
        F.when(F.col("account_code").isNotNull() & F.col("__chart_code").isNull(), F.lit("account_unknown")),
        F.when(F.col("amount").isNull(), F.lit("amount_missing")),
        F.when(~F.col("amount").between(-AMOUNT_LIMIT, AMOUNT_LIMIT), F.lit("amount_out_of_range")),
        F.when(F.col("posting_date").isNull(), F.lit("posting_date_missing"))), lambda x: x.isNotNull())
    return joined.withColumn("failed_rules", failed).drop("__chart_code").select(*GL_COLUMNS, *others, "failed_rules")


def silver_lines_of(gl: DataFrame, chart: DataFrame) -> DataFrame:
    """The cleaned ledger (accepted lines only) of any ledger history, lazily."""
    return split_silver(current_lines(gl), chart)[0]


def silver_lines(spark: SparkSession, root: str) -> DataFrame:
    return silver_lines_of(read_table(spark, root, "gl_entries"), read_table(spark, root, "chart_of_accounts"))


def silver_gl(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the cleaned ledger table.

    One pass writes every current line to ``lines`` with its status: ``status=accepted`` is the
    cleaned table and ``status=quarantined`` keeps the rejected lines with the rules they failed.
    Files are sorted by (journal_id, line_no) within the dedupe's key partitioning. The ledger
    source's quality rules then run over the accepted lines and the report is written too.
    Returns the accepted lines as written.
    """
    out_path = out_path or work_path(spark, "silver", "gl")
    chart = read_table(spark, root, "chart_of_accounts")
    flagged = flag_silver(current_lines(read_table(spark, root, "gl_entries")), chart)
    (flagged.withColumn("status", F.when(F.size("failed_rules") == 0, "accepted").otherwise("quarantined"))
     .sortWithinPartitions("status", *LINE_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(f"{out_path}/lines"))
    table = accepted_lines(spark, out_path)
    rules = expand_rules(read_table(spark, root, "file_sources"))
    report = quality_report(table, checks_for(rules, "gl_entries"), lambda t: read_table(spark, root, t))
    report.write.mode("overwrite").parquet(f"{out_path}/quality")
    return table


def accepted_lines(spark: SparkSession, silver_path: str) -> DataFrame:
    """The cleaned ledger as ``silver_gl`` wrote it to ``silver_path``."""
    return spark.read.schema(GL_DDL).parquet(f"{silver_path}/lines/status=accepted")


def materialized_silver(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned ledger written once to the work folder, for reports that read it several times."""
    return materialize(conform(silver_lines(spark, root), GL_DDL), work_path(spark, "silver", "gl_lines"))


def monthly_figures(lines: DataFrame) -> DataFrame:
    """Lines, debits, credits and net per (entity, account, posting month)."""
    amt = F.col("amount")
    out = lines.groupBy("entity_code", "account_code", month_start("posting_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).alias("debit"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).alias("credit"))
    return out.withColumn("net", F.col("debit") - F.col("credit"))


def gl_monthly_rollup(spark: SparkSession, root: str, out_path: str | None = None,
                      lines: DataFrame | None = None) -> DataFrame:
    """Debits, credits and net per entity, account and month, written as a keyed table.

    ``lines`` is the cleaned ledger, if it is built already.
    """
    rollup = conform(monthly_figures(silver_lines(spark, root) if lines is None else lines),
                     f"entity_code string, account_code string, month date, lines bigint, "
                     f"debit {MONEY}, credit {MONEY}, net {MONEY}")
    out_path = out_path or work_path(spark, "gold", "gl_monthly_rollup")
    return write_table(rollup, out_path, keys=["entity_code", "account_code", "month"])


def trial_balance(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Monthly trial balance with opening and closing balances, gap months filled.

    Each (entity, account) pair gets every month from its first month through the last month in
    the ledger. Running balances are windows over a pair's monthly rows, which are few. ``lines`` is
    the cleaned ledger, if it is built already.
    """
    lines = silver_lines(spark, root) if lines is None else lines
    monthly = materialize(monthly_figures(lines), work_path(spark, "gold", "gl_monthly"))
    last_month = scalar(monthly.agg(F.max("month")))
    pairs = monthly.groupBy("entity_code", "account_code").agg(F.min("month").alias("first_month"))
    grid = pairs.select("entity_code", "account_code", F.explode(
        F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = (grid.join(monthly, ["entity_code", "account_code", "month"], "left")
              .select("entity_code", "account_code", "month",
                      F.coalesce("debit", F.lit(0)).alias("debit"),
                      F.coalesce("credit", F.lit(0)).alias("credit"),
                      F.coalesce("net", F.lit(0)).alias("net")))
    w = (Window.partitionBy("entity_code", "account_code").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    balances = filled.withColumn("opening", F.coalesce(F.sum("net").over(w), F.lit(0)))
    chart = (read_table(spark, root, "chart_of_accounts")
             .select("account_code", "account_type", "normal_balance"))
    out = (balances.join(chart, "account_code", "left")
           .withColumn("closing", F.col("opening") + F.col("debit") - F.col("credit")))
    return conform(out, f"entity_code string, account_code string, account_type string, normal_balance string, "
                        f"month date, opening {MONEY}, debit {MONEY}, credit {MONEY}, closing {MONEY}")


def account_ancestors(chart: DataFrame, work: str | None = None) -> DataFrame:
    """(account_code, ancestor_code) for every account and each account above it, itself included.

    The chart is walked one level per step with a join to the parent edges until no account has
    a further parent; the number of steps is the depth of the tree. Each step's pairs are written
    below ``work`` (default: a fresh work folder), so no step repeats earlier joins. A chart in
    which an account is above itself raises ``ValueError``.
    """
    edges = (chart.select(F.col("account_code").alias("__child"),
                          F.col("parent_code").alias("__parent"))
             .filter(F.col("__parent").isNotNull()))
    work = work or work_path(chart.sparkSession, "account_ancestors")
    closure = frontier = chart.select("account_code", F.col("account_code").alias("ancestor_code")).distinct()
    for level in count(1):
        frontier = materialize(frontier.join(edges, frontier["ancestor_code"] == edges["__child"])
                               .select("account_code", F.col("__parent").alias("ancestor_code")).distinct(),
                               f"{work}/level-{level}")
        pairs, loops = frontier.agg(F.count(F.lit(1)), F.count_if(F.col("account_code") == F.col("ancestor_code"))).first()
        if loops:
            raise ValueError("the chart of accounts has an account above itself")
        if not pairs:
            break
        closure = closure.unionByName(frontier)
    return closure.distinct()


def account_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Ledger balances rolled up the chart-of-accounts tree, per entity and chart account."""
    chart = read_table(spark, root, "chart_of_accounts")
    lines = silver_lines(spark, root)
    direct = lines.groupBy("entity_code", "account_code").agg(F.sum("amount").alias("direct_net"))
    ancestors = account_ancestors(chart)
    rolled = (direct.join(ancestors, "account_code")
              .groupBy("entity_code", "ancestor_code").agg(F.sum("direct_net").alias("rolled_net"))
              .withColumnRenamed("ancestor_code", "account_code"))
    entities = direct.select("entity_code").distinct()
    accounts = chart.select("account_code", "parent_code", "level")
    # The report has one row per entity and chart account by definition; the chart is small.
    grid = entities.crossJoin(accounts)
    out = (grid.join(direct, ["entity_code", "account_code"], "left")
           .join(rolled, ["entity_code", "account_code"], "left")
           .select("entity_code", "account_code", "parent_code", "level",
                   F.coalesce("direct_net", F.lit(0)).alias("direct_net"),
                   F.coalesce("rolled_net", F.lit(0)).alias("rolled_net")))
    return conform(out, f"entity_code string, account_code string, parent_code string, level int, "
                        f"direct_net {MONEY}, rolled_net {MONEY}")


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Lines that landed after their posting month closed (end of the 5th of the next month)."""
    lines = silver_lines(spark, root)
    close_date = F.date_add(F.add_months(month_start("posting_date"), 1), 4)
    late = lines.filter(F.col("landed_at") >= F.date_add(close_date, 1).cast("timestamp"))
    out = late.select("journal_id", "line_no", "entity_code", "posting_date", "landed_at",
                      F.datediff(F.to_date("landed_at"), close_date).alias("days_late"))
    return conform(out, "journal_id string, line_no int, entity_code string, posting_date date, "
                        "landed_at timestamp, days_late int")


def benford_gl(spark: SparkSession, root: str) -> DataFrame:
    """First-digit distribution of ledger amounts per entity against Benford's law."""
    lines = silver_lines(spark, root).filter(F.abs("amount") >= 1)
    digits = lines.select("entity_code", F.substring(F.floor(F.abs("amount")).cast("string"), 1, 1)
                          .cast("int").alias("digit"))
    counts = digits.groupBy("entity_code", "digit").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("entity_code").agg(F.sum("lines").alias("total"))
    grid = totals.select("entity_code", "total", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("digit"))
    out = (grid.join(counts, ["entity_code", "digit"], "left")
           .withColumn("lines", F.coalesce("lines", F.lit(0)))
           .withColumn("share", F.col("lines") / F.col("total"))
           .withColumn("expected", F.log10(1 + 1 / F.col("digit")))
           .withColumn("deviation", F.col("share") - F.col("expected")))
    return conform(out, "entity_code string, digit int, lines bigint, share double, expected double, deviation double")


def amount_outliers_by_account(spark: SparkSession, root: str, min_lines: int = 30,
                               threshold: float = 4.0) -> DataFrame:
    """Lines whose amount is more than ``threshold`` sample standard deviations from the account mean."""
    lines = materialized_silver(spark, root)
    amt = F.col("amount").cast("double")
    stats = (lines.groupBy("account_code")
             .agg(F.count(F.lit(1)).alias("__n"), F.avg(amt).alias("__mean"), F.stddev_samp(amt).alias("__sd"))
             .filter((F.col("__n") >= min_lines) & (F.col("__sd") > 0)))
    scored = (lines.join(stats, "account_code")
              .withColumn("z", (amt - F.col("__mean")) / F.col("__sd")))
    return conform(scored.filter(F.abs("z") > threshold),
                   "journal_id string, line_no int, account_code string, amount decimal(18,2), z double")


def clearing_account_check(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balance of the cash clearing accounts per entity and across entities."""
    lines = silver_lines(spark, root).filter(F.col("account_code").isin(CLEARING_ACCOUNTS))
    per_entity = lines.groupBy("entity_code", month_start("posting_date").alias("month")) \
        .agg(F.sum("amount").alias("net"))
    overall = per_entity.groupBy("month").agg(F.sum("net").alias("net")).withColumn("entity_code", F.lit("ALL"))
    out = per_entity.unionByName(overall).withColumn("balanced", F.col("net") == 0)
    return conform(out, f"entity_code string, month date, net {MONEY}, balanced boolean")


def cost_center_expense_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Expense lines and net per entity, cost center and month."""
    chart = read_table(spark, root, "chart_of_accounts")
    expense = chart.filter(F.col("account_type") == "expense").select("account_code")
    lines = silver_lines(spark, root).join(expense, "account_code", "left_semi")
    out = lines.groupBy("entity_code", "cost_center", month_start("posting_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("net"))
    return conform(out, f"entity_code string, cost_center string, month date, lines bigint, net {MONEY}")


def restated_periods(spark: SparkSession, root: str, version: int = 60) -> DataFrame:
    """Monthly balances that changed between the ledger as of ``version`` and the latest ledger.

    Both ledgers come from one reading of the history, and a row current in both counts for both.
    """
    gl = read_table(spark, root, "gl_entries").filter(F.col("journal_id").isNotNull())
    then, now = current_in(version, "batch_id"), F.col("superseded_in").isNull()
    rows = with_validity(gl, LINE_KEY, LINE_VERSION_ORDER, "batch_id").filter(then | now)
    clean = flag_silver(rows, read_table(spark, root, "chart_of_accounts"), ("superseded_in",)).filter(F.size("failed_rules") == 0)
    net = lambda state: F.coalesce(F.sum(F.when(state, F.col("amount"))), F.lit(0))
    out = (clean.groupBy("entity_code", "account_code", month_start("posting_date").alias("month"))
           .agg(net(then).alias("old_net"), net(now).alias("new_net")).filter("old_net != new_net")
           .withColumn("delta", F.col("new_net") - F.col("old_net")))
    return conform(out, f"entity_code string, account_code string, month date, old_net {MONEY}, "
                        f"new_net {MONEY}, delta {MONEY}")


def journal_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Journals whose current lines do not net to zero."""
    lines = current_lines(read_table(spark, root, "gl_entries"))
    amt = F.col("amount")
    out = lines.groupBy("journal_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).alias("debit_total"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).alias("credit_total"),
        F.coalesce(F.sum(amt), F.lit(0)).alias("net_amount"))
    return conform(out.filter(F.col("net_amount") != 0),
                   f"journal_id string, lines bigint, debit_total {MONEY}, credit_total {MONEY}, net_amount {MONEY}")


def suggested_account(code) -> F.Column:
    """Repair candidate for an account code: trimmed, and zero-padded to five digits when numeric."""
    t = strip_ws(code)
    return F.when(t.rlike("^[0-9]+$") & (F.length(t) < 5), F.lpad(t, 5, "0")).otherwise(t)


def gl_orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger account codes missing from the chart, with volume and a suggested repair."""
    gl = read_table(spark, root, "gl_entries").filter(F.col("account_code").isNotNull())
    codes = chart_codes(read_table(spark, root, "chart_of_accounts"))
    orphans = gl.join(codes, gl["account_code"] == codes["__chart_code"], "left_anti")
    per_code = orphans.groupBy("account_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_total"),
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"))
    with_guess = per_code.withColumn("__guess", suggested_account(F.col("account_code")))
    out = (with_guess.join(codes, with_guess["__guess"] == codes["__chart_code"], "left")
           .withColumn("suggested_code", F.col("__chart_code")))
    return conform(out, f"account_code string, lines bigint, amount_total {MONEY}, first_posting date, "
                        f"last_posting date, suggested_code string")


def _profile_text(c: str, dtype: str) -> F.Column:
    col = F.col(c)
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    if dtype == "timestamp":
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def profile_table(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Per column: rows, NULLs, approximate distinct values, smallest and largest value as text.

    All figures of all columns come from one aggregate over one scan.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = f.name
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}"),
                 F.approx_count_distinct(c, rsd).alias(f"__d{i}"),
                 F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}")]
    agg = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        dtype = f.dataType.simpleString()
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.col("__rows").alias("rows"), F.col(f"__n{i}").alias("nulls"),
            F.col(f"__d{i}").alias("approx_distinct"),
            _profile_text(f"__lo{i}", dtype).alias("min_value"),
            _profile_text(f"__hi{i}", dtype).alias("max_value")))
    return conform(agg.select(F.inline(F.array(*rows))),
                   "position int, column_name string, rows bigint, nulls bigint, approx_distinct bigint, "
                   "min_value string, max_value string")


def profile_gl_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile_table(read_table(spark, root, "gl_entries").select(*GL_COLUMNS))


def heavy_hitter_accounts(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Account codes (as stored, NULL included) carrying at least ``min_share`` of all ledger lines.

    Counts are exact: a hash aggregation per code is already combined map-side, and the result
    has at most 1/min_share rows.
    """
    counts = read_table(spark, root, "gl_entries").groupBy("account_code").agg(
        F.count(F.lit(1)).alias("approx_lines"))
    total = scalar(counts.agg(F.sum("approx_lines")))
    return conform(counts.filter(F.col("approx_lines") >= F.lit(min_share * (total or 0))),
                   "account_code string, approx_lines bigint")


def approx_amount_quantiles(spark: SparkSession, root: str, min_lines: int = 100,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per account."""
    lines = silver_lines(spark, root)
    out = lines.groupBy("account_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("p")).filter(F.col("lines") >= min_lines)
    return conform(out.select("account_code", "lines", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                              F.col("p")[2].alias("p99")),
                   "account_code string, lines bigint, p50 decimal(18,2), p90 decimal(18,2), p99 decimal(18,2)")


def bernoulli_sample(df: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key and
    the seed, so the sample does not depend on partitioning and is the same on every rerun."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))


def audit_sample_gl(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """One percent audit sample of cleaned ledger lines; every entity is sampled at the same rate."""
    return conform(bernoulli_sample(silver_lines(spark, root), LINE_KEY, fraction, seed), GL_DDL)


# Words in line descriptions that usually mark hand-made entries (lower case, matched as substrings).
MANUAL_ENTRY_WORDS = ["manual", "adjust", "revers", "correct", "reclass", "write off", "write-off",
                      "override", "plug", "suspense"]


def journal_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each journal of the cleaned ledger by how unusual it is, to direct audit attention.

    Signals, each from one aggregation (no pairs of lines or accounts are ever formed):
      * amounts: the largest |z| of its lines against their account's mean and deviation;
      * accounts used together: how many journals share its exact set of accounts, and how many
        journals use its least-used account;
      * timing: lines posted on a weekend or landed after the period closed;
      * text: descriptions with words of manual entries; round amounts;
      * balance: the journal does not net to zero.
    Higher scores are more unusual.
    """
    lines = materialized_silver(spark, root)
    amt = F.col("amount").cast("double")
    stats = (lines.groupBy("account_code")
             .agg(F.avg(amt).alias("__mean"), F.stddev_samp(amt).alias("__sd")))
    acct_use = (lines.select("journal_id", "account_code").distinct()
                .groupBy("account_code").agg(F.count(F.lit(1)).alias("__acct_journals")))
    close_start = F.date_add(F.add_months(month_start("posting_date"), 1), 5).cast("timestamp")
    words = "|".join(MANUAL_ENTRY_WORDS)
    scored_lines = (lines.join(stats, "account_code")
                    .join(acct_use, "account_code")
                    .withColumn("__z", F.when(F.col("__sd") > 0, F.abs((amt - F.col("__mean")) / F.col("__sd")))
                                .otherwise(F.lit(0.0))))
    per_journal = scored_lines.groupBy("journal_id").agg(
        F.max("entity_code").alias("entity_code"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.abs("amount")).alias("amount_abs_total"),
        F.sum("amount").alias("net_amount"),
        F.max("__z").alias("max_abs_z"),
        F.min("__acct_journals").alias("min_account_journals"),
        F.xxhash64(F.array_sort(F.collect_set("account_code"))).alias("__combo"),
        F.max(F.dayofweek("posting_date").isin(1, 7).cast("int")).alias("weekend"),
        F.max((F.col("landed_at") >= close_start).cast("int")).alias("late"),
        F.sum(F.lower(F.coalesce("description", F.lit(""))).rlike(words).cast("int")).alias("keyword_lines"),
        F.avg(((F.abs("amount") >= 1000) & (F.col("amount") % 1000 == 0)).cast("double")).alias("round_share"))
    combos = per_journal.groupBy("__combo").agg(F.count(F.lit(1)).alias("combo_journals"))
    out = per_journal.join(combos, "__combo").drop("__combo")
    score = (2.0 * F.least(F.col("max_abs_z") / 4.0, F.lit(3.0))
             + 1.5 / F.log2(1.0 + F.col("combo_journals"))
             + 1.0 / F.log2(1.0 + F.col("min_account_journals"))
             + 0.5 * F.col("weekend") + 0.5 * F.col("late")
             + F.least(F.col("keyword_lines"), F.lit(1)) + F.col("round_share")
             + 2.0 * (F.col("net_amount") != 0).cast("int"))
    out = out.withColumn("unbalanced", F.col("net_amount") != 0).withColumn("score", score)
    return conform(out, f"journal_id string, entity_code string, lines bigint, amount_abs_total {MONEY}, "
                        f"max_abs_z double, combo_journals bigint, min_account_journals bigint, "
                        f"weekend boolean, late boolean, keyword_lines bigint, round_share double, "
                        f"unbalanced boolean, score double")


def gl_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Why current ledger lines are held back from the cleaned ledger, per entity and rule.

    Counts the current lines each quarantine rule rejects (a line breaking two rules counts for
    both), with their amount and posting-date span, so data stewards see which feeds to fix.
    """
    _, bad = split_silver(current_lines(read_table(spark, root, "gl_entries")),
                          read_table(spark, root, "chart_of_accounts"))
    per_rule = bad.select("entity_code", "amount", "posting_date", F.explode("failed_rules").alias("rule"))
    out = per_rule.groupBy("entity_code", "rule").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_total"),
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"))
    return conform(out, f"entity_code string, rule string, lines bigint, amount_total {MONEY}, "
                        f"first_posting date, last_posting date")


def trial_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Does each entity's cleaned ledger balance per posting month (debits equal credits)?"""
    amt = F.col("amount")
    out = (silver_lines(spark, root)
           .groupBy("entity_code", month_start("posting_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).alias("debit"),
                F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).alias("credit"))
           .withColumn("difference", F.col("debit") - F.col("credit"))
           .withColumn("balanced", F.col("difference") == 0))
    return conform(out, f"entity_code string, month date, lines bigint, debit {MONEY}, credit {MONEY}, "
                        f"difference {MONEY}, balanced boolean")
