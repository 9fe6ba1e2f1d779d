"""Raw load of the JSON-lines bank feed with a schema that grows.

The feed's landed lines (file, line number, text, landing) are parsed into typed transaction
columns. One aggregate over the lines finds every other field, whatever its name; each becomes a
text column. All landings are then written at once, every landing into its own partition. The raw
table widens when a load brings a new field, and older rows read NULL. Unreadable lines go to a
quarantine table. Each landing gets its own audit run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.json import field_names, names_in
from finlake.operators.keys import column_names, conform
from finlake.plans.bank import RAW_TXN_DDL, bad_lines, parse_bank_lines
from finlake.session import work_path
from finlake.sources.audit_log import AuditLog
from finlake.sources.raw import LINEAGE_COLUMNS, RawTable, add_lineage
from finlake.sources.tables import read_table

# Fields that feed the typed columns; all others become text columns.
TYPED_FIELDS = ["txn_id", "account", "booked", "amount", "currency", "ref", "counterparty", "memo", "tags", "category"]


def text_columns(fields: list[str]) -> dict[str, str]:
    """The column of each field without a typed one. Columns differ by more than case: a taken name gets underscores."""
    taken = {c.lower() for c in [*column_names(RAW_TXN_DDL), *LINEAGE_COLUMNS, "batch_id"]}
    columns = {}
    for field in sorted(set(fields) - set(TYPED_FIELDS)):
        name = field or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        columns[field] = name
    return columns


def ingest_bank_lines(spark: SparkSession, lines: DataFrame, raw_path: str, quarantine_path: str,
                      audit: AuditLog, source_id: str = "bank_lines") -> DataFrame:
    """Load landed feed lines into a typed raw table; returns the raw table."""
    landed = lines.groupBy("batch_id").agg(field_names("payload").alias("fields")).collect()
    runs = audit.start(source_id, "bronze", sorted(r.batch_id for r in landed))
    try:
        (bad_lines(lines).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("batch_id").parquet(quarantine_path))
        others = text_columns([name for r in landed for name in names_in(r.fields)])
        parsed = parse_bank_lines(lines, others).drop("batch_id")
        raw = RawTable(spark, raw_path)
        raw.write_loads(add_lineage(parsed, source_id, "incremental", F.col("_load_id"), source_file=F.col("_source_file")))
        table = raw.read()
        counts = {r[0]: r[1] for r in table.groupBy("_load_id").count().collect()}
        audit.finish(runs, "success", counts)
        return table
    except Exception as exc:
        audit.finish(runs, "failed", error=f"{type(exc).__name__}: {exc}")
        raise


def ingest_bank_json(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Load the bank feed's landed lines, landing by landing, into a typed raw table."""
    out_path = out_path or work_path(spark, "bronze", "bank_lines")
    table = ingest_bank_lines(spark, read_table(spark, root, "bank_lines"), f"{out_path}/raw",
                              f"{out_path}/quarantine", AuditLog(spark, f"{out_path}/audit"))
    return conform(table, RAW_TXN_DDL)
