"""Loader control table: which sources exist, which run, their marks and their quality rules.

The control table is append-only: a change to a source is a new row with a later
``updated_at``, and a source's current row is its row with the largest ``updated_at``.
All jobs here are set-based; none loops over sources on the driver.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.json import is_json_object
from finlake.functions.text import is_blank, midnight_utc, strict_iso_date, strip_ws
from finlake.operators.keys import conform, desc_nulls_last
from finlake.session import work_path
from finlake.sources.tables import read_table

CONTROL_DDL = (
    "source_id string, source_path string, file_format string, delimiter string, header boolean, "
    "target_table string, load_type string, watermark_column string, last_loaded_at timestamp, "
    "dq_rules string, is_active boolean, created_at timestamp, updated_at timestamp")
CONTROL_COLUMNS = [p.strip().split(" ")[0] for p in CONTROL_DDL.split(",")]
REQUIRED_FIELDS = ["source_id", "source_path", "file_format", "target_table", "load_type"]
KNOWN_FORMATS = ["csv", "parquet", "json", "delta"]
LOAD_TYPES = ["full", "incremental"]

UTC = dt.timezone.utc
DEFAULT_NOW = dt.datetime(2024, 3, 31, tzinfo=UTC)


def current_rows(control: DataFrame) -> DataFrame:
    """The current row of each source: its row with the largest ``updated_at``.

    Exact repeats count once. When the largest ``updated_at`` is shared by rows that differ, the
    current row is ambiguous and the source is left out.
    """
    by_source = Window.partitionBy("source_id")
    top = (control.select(*CONTROL_COLUMNS)
           .withColumn("__max", F.max("updated_at").over(by_source))
           .filter(F.col("updated_at") == F.col("__max")).drop("__max")
           .distinct())
    return (top.withColumn("__n", F.count(F.lit(1)).over(by_source))
            .filter(F.col("__n") == 1).drop("__n"))


def latest_rows(control: DataFrame, tie_break: list[str]) -> DataFrame:
    """One row per source, the largest ``updated_at`` first and then ``tie_break`` columns."""
    w = Window.partitionBy("source_id").orderBy(*desc_nulls_last(["updated_at", *tie_break]))
    return (control.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1).drop("__rank"))


def active_rows(control: DataFrame) -> DataFrame:
    """Current rows whose ``is_active`` is true (NULL and false are excluded)."""
    return current_rows(control).filter(F.col("is_active") == F.lit(True))


def active_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sources the loader should run, with all control columns exactly as stored."""
    return conform(active_rows(read_table(spark, root, "file_sources")), CONTROL_DDL)


def _any_blank(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_blank(c)
    return cond


def control_problems(control: DataFrame) -> DataFrame:
    """One row per (source_id, problem) with the number of that source's rows showing it."""
    rows_per_id = F.count(F.lit(1)).over(Window.partitionBy("source_id"))
    rules_blank = F.col("dq_rules").isNull() | (strip_ws("dq_rules") == "")
    checks = [
        ("missing_field", _any_blank(REQUIRED_FIELDS)),
        ("unknown_format", ~F.lower("file_format").isin(KNOWN_FORMATS)),
        ("unknown_load_type", ~F.col("load_type").isin(LOAD_TYPES)),
        ("incremental_without_watermark",
         (F.col("load_type") == "incremental") & is_blank("watermark_column")),
        ("bad_rules", ~rules_blank & ~is_json_object("dq_rules")),
        ("duplicate_id", rows_per_id > 1),
    ]
    flagged = control.select(
        "source_id",
        F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                 lambda x: x.isNotNull()).alias("problems"))
    return (flagged.select("source_id", F.explode("problems").alias("problem"))
            .groupBy("source_id", "problem").agg(F.count(F.lit(1)).alias("rows")))


def validate_control_rows(spark: SparkSession, root: str) -> DataFrame:
    """Control rows the loader cannot run safely, one row per source and problem."""
    return conform(control_problems(read_table(spark, root, "file_sources")),
                   "source_id string, problem string, rows bigint")


def registration_outcome(requests: DataFrame) -> DataFrame:
    """Replay control rows as registration requests; returns every request with its outcome.

    Requests are ordered by ``updated_at`` and ``created_at`` (unknown times last); among requests tied
    there for one source, the greatest ``(source_path, target_table)`` comes first. The first
    request of a source with all required fields present is accepted; the rest are rejected.
    """
    valid = ~_any_blank(REQUIRED_FIELDS)
    others = [c for c in CONTROL_COLUMNS
              if c not in ("source_id", "updated_at", "created_at", "source_path", "target_table")]
    order = [F.col("updated_at").asc_nulls_last(), F.col("created_at").asc_nulls_last(),
             F.col("source_path").desc_nulls_last(), F.col("target_table").desc_nulls_last(),
             *[F.col(c).desc_nulls_last() for c in others]]
    w = Window.partitionBy("source_id", "__valid").orderBy(*order)
    ranked = (requests.select(*CONTROL_COLUMNS)
              .withColumn("__valid", valid)
              .withColumn("__rank", F.row_number().over(w)))
    accepted = F.col("__valid") & (F.col("__rank") == 1)
    return (ranked.withColumn("outcome", F.when(accepted, "accepted").otherwise("rejected"))
            .withColumn("reason", F.when(~F.col("__valid"), "missing_field")
                        .when(~accepted, "already_registered"))
            .drop("__valid", "__rank"))


def with_registration_defaults(df: DataFrame) -> DataFrame:
    """``header`` defaults to true for CSV sources and ``is_active`` to true."""
    return (df.withColumn("header", F.when(F.col("header").isNull() & (F.lower("file_format") == "csv"),
                                           F.lit(True)).otherwise(F.col("header")))
            .withColumn("is_active", F.coalesce(F.col("is_active"), F.lit(True))))


def register_sources(spark: SparkSession, root: str, control_path: str | None = None) -> DataFrame:
    """Rebuild a clean control table from registration requests.

    Accepted rows are appended to the control table at ``control_path``; rejected requests are
    written beside it with their reason.
    """
    outcome = registration_outcome(read_table(spark, root, "file_sources"))
    control_path = control_path or work_path(spark, "control", "file_sources")
    outcome.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(f"{control_path}_requests")
    requests = spark.read.parquet(f"{control_path}_requests")
    accepted = with_registration_defaults(requests.filter(F.col("outcome") == "accepted"))
    return ControlTable(spark, control_path).append(accepted)


def stale_candidates(control: DataFrame, run_events: DataFrame, window_start) -> DataFrame:
    """Active sources with no successful run ending at or after ``window_start``."""
    recent_ok = (run_events.filter((F.col("status") == "success") & (F.col("end_time") >= F.lit(window_start)))
                 .select("source_id").distinct())
    return active_rows(control).join(recent_ok, "source_id", "left_anti")


def deactivate_stale_sources(spark: SparkSession, root: str,
                             now: dt.datetime = DEFAULT_NOW,
                             window_start: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=UTC),
                             control_path: str | None = None) -> DataFrame:
    """Soft-delete stale active sources: append their current row with ``is_active`` false."""
    control = read_table(spark, root, "file_sources")
    stale = stale_candidates(control, read_table(spark, root, "run_events"), window_start)
    new_rows = conform(stale.withColumn("is_active", F.lit(False))
                       .withColumn("updated_at", F.lit(now).cast("timestamp")), CONTROL_DDL)
    control_path = control_path or work_path(spark, "control", "file_sources")
    return ControlTable(spark, control_path, seed=control).append(new_rows)


class ControlTable:
    """An append-only control table stored as Parquet at ``path``.

    Each append is one revision folder (``_revision=<n>``), so a reader can tell which rows a
    job added. ``seed`` is copied in as revision 0 when the table does not exist yet, so a job
    can start from an existing control table and append without touching it.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path
        if seed is not None and not self.exists():
            conform(seed, CONTROL_DDL).write.mode("overwrite").parquet(f"{path}/_revision=0")

    def exists(self) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self) -> DataFrame:
        return self.spark.read.schema(CONTROL_DDL + ", _revision bigint").parquet(self.path)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as a new revision and return them as written."""
        revision = time.time_ns()
        target = f"{self.path}/_revision={revision}"
        conform(rows, CONTROL_DDL).write.mode("overwrite").parquet(target)
        return self.spark.read.schema(CONTROL_DDL).parquet(target)

    def current(self) -> DataFrame:
        return latest_rows(self.read(), ["_revision"]).drop("_revision")


def mark_values() -> dict[str, Column]:
    """Watermark value of each landed incremental source, as a UTC timestamp."""
    return {
        "gl_entries": midnight_utc("posting_date"),
        "ap_invoices": midnight_utc(strict_iso_date(strip_ws("invoice_date"))),
        "ar_invoices": midnight_utc("invoice_date"),
        "cash_receipts": midnight_utc("receipt_date"),
        "bank_lines": F.col("landed_at"),
    }


def advance_marks(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                  control_path: str | None = None) -> DataFrame:
    """New high-water mark per landed incremental source; a mark never moves backwards.

    Each table contributes one column-pruned aggregate (its largest watermark value). The new
    control rows are appended to the control table.
    """
    maxima = None
    for source_id, value in mark_values().items():
        part = (read_table(spark, root, source_id)
                .agg(F.max(value).alias("table_max"))
                .withColumn("source_id", F.lit(source_id)))
        maxima = part if maxima is None else maxima.unionByName(part)
    control = read_table(spark, root, "file_sources")
    current = latest_rows(control, ["last_loaded_at"])
    marks = (maxima.join(current, "source_id", "left")
             .select("source_id", F.col("last_loaded_at").alias("old_mark"),
                     F.greatest("last_loaded_at", "table_max").alias("new_mark"),
                     F.lit(now).cast("timestamp").alias("updated_at")))
    control_path = control_path or work_path(spark, "control", "file_sources")
    table = ControlTable(spark, control_path, seed=control)
    updated = (current.join(marks.select("source_id", "new_mark"), "source_id")
               .withColumn("last_loaded_at", F.col("new_mark"))
               .withColumn("updated_at", F.lit(now).cast("timestamp")))
    table.append(updated)
    return conform(marks, "source_id string, old_mark timestamp, new_mark timestamp, updated_at timestamp")


RULES_SCHEMA = ("null_cols array<string>, min_rows bigint, "
                "value_ranges map<string, struct<min: double, max: double>>, "
                "referential map<string, string>")
RULE_DDL = ("source_id string, check_seq int, check_name string, column_name string, "
            "min_rows bigint, min_value double, max_value double, lookup string")


def expand_rules(control: DataFrame) -> DataFrame:
    """One row per quality check from each source's current JSON rules.

    Order within a source: null checks, the row-count check, range checks, referential checks,
    keeping list and object order. Unparseable rules give one ``invalid_rules`` row.
    """
    current = latest_rows(control, ["dq_rules"]).select("source_id", "dq_rules")
    text = strip_ws("dq_rules")
    empty = F.col("dq_rules").isNull() | (text == "") | (text == "{}")
    valid = is_json_object("dq_rules")
    rules = F.from_json(text, RULES_SCHEMA)

    def check(name, column=None, min_rows=None, lo=None, hi=None, lookup=None):
        return F.struct(
            name.alias("check_name"),
            (column if column is not None else F.lit(None).cast("string")).alias("column_name"),
            (min_rows if min_rows is not None else F.lit(None).cast("bigint")).alias("min_rows"),
            (lo if lo is not None else F.lit(None).cast("double")).alias("min_value"),
            (hi if hi is not None else F.lit(None).cast("double")).alias("max_value"),
            (lookup if lookup is not None else F.lit(None).cast("string")).alias("lookup"))

    empty_checks = F.array().cast(
        "array<struct<check_name string, column_name string, min_rows bigint, min_value double, "
        "max_value double, lookup string>>")
    null_checks = F.transform(F.coalesce(rules["null_cols"], F.array().cast("array<string>")),
                              lambda c: check(F.concat(F.lit("null_check:"), c), column=c))
    row_check = F.when(rules["min_rows"].isNotNull(),
                       F.array(check(F.lit("min_row_count"), min_rows=rules["min_rows"]))) \
        .otherwise(empty_checks)
    range_checks = F.transform(
        F.coalesce(F.map_entries(rules["value_ranges"]),
                   F.array().cast("array<struct<key string, value struct<min double, max double>>>")),
        lambda e: check(F.concat(F.lit("range_check:"), e["key"]), column=e["key"],
                        lo=e["value"]["min"], hi=e["value"]["max"]))
    ref_checks = F.transform(
        F.coalesce(F.map_entries(rules["referential"]),
                   F.array().cast("array<struct<key string, value string>>")),
        lambda e: check(F.concat(F.lit("referential_check:"), e["key"]), column=e["key"],
                        lookup=e["value"]))
    all_checks = (F.when(empty, empty_checks)
                  .when(~valid, F.array(check(F.lit("invalid_rules"))))
                  .otherwise(F.concat(null_checks, row_check, range_checks, ref_checks)))
    expanded = current.select("source_id", F.posexplode(all_checks).alias("pos", "c"))
    return conform(expanded.select("source_id", (F.col("pos") + 1).alias("check_seq"), "c.*"), RULE_DDL)


def dq_rules_expand(spark: SparkSession, root: str) -> DataFrame:
    """Each source's JSON quality rules as one row per check."""
    return expand_rules(read_table(spark, root, "file_sources"))
