"""Vendor master: weekly full extracts turned into a type 2 dimension, change events and clusters.

Every job reduces each extract to one row per vendor first; windows then run per vendor over its
extracts (a few dozen rows a year), never over a whole extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.functions.text import strip_ws
from finlake.operators.keys import conform, latest_per_key, scalar
from finlake.operators.scd import change_events, scd2_versions
from finlake.operators.graph import connected_components
from finlake.session import work_path
from finlake.sources.tables import read_table, write_table

TRACKED = ["vendor_name", "tax_id", "country", "payment_terms", "status", "bank_account"]
VENDOR_DDL = ("vendor_id string, vendor_name string, tax_id string, country string, payment_terms string, "
              "status string, bank_account string, updated_at timestamp, source_file string, "
              "landed_at timestamp, batch_id bigint")
SCD2_DDL = ("vendor_id string, vendor_name string, tax_id string, country string, payment_terms string, "
            "status string, bank_account string, valid_from timestamp, valid_to timestamp, is_current boolean")


def extract_times(vm: DataFrame) -> DataFrame:
    """One row per extract (batch_id) with the time it became valid: its landing time."""
    return vm.groupBy("batch_id").agg(F.min("landed_at").alias("extract_at"))


def reduce_extracts(vm: DataFrame) -> DataFrame:
    """One row per (extract, vendor): latest ``updated_at``, then greatest tracked values."""
    return latest_per_key(vm, ["batch_id", "vendor_id"], ["updated_at", *TRACKED])


def vendor_scd2_frame(vm: DataFrame) -> DataFrame:
    """Type 2 vendor dimension: one row per vendor version with validity times."""
    versions = scd2_versions(reduce_extracts(vm), extract_times(vm), "vendor_id", "batch_id", "extract_at", TRACKED)
    return conform(versions, SCD2_DDL)


def vendor_scd2(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build and write the type 2 vendor dimension, clustered by (vendor_id, valid_from)."""
    dim = vendor_scd2_frame(read_table(spark, root, "vendor_master"))
    out_path = out_path or work_path(spark, "gold", "vendor_scd2")
    return write_table(dim, out_path, keys=["vendor_id", "valid_from"])


def vendor_snapshot_cdc(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete events between consecutive vendor extracts."""
    vm = read_table(spark, root, "vendor_master")
    events = change_events(reduce_extracts(vm), extract_times(vm), "vendor_id", "batch_id", TRACKED)
    return conform(events, "vendor_id string, batch_id bigint, change string, changed_columns array<string>")


def current_vendor_names(vm: DataFrame) -> DataFrame:
    """Each vendor's trimmed name in the latest extract containing it."""
    reduced = reduce_extracts(vm)
    latest = latest_per_key(reduced, ["vendor_id"], ["batch_id"])
    return latest.select("vendor_id", strip_ws("vendor_name").alias("vendor_name"))


def vendor_as_of_extract(spark: SparkSession, root: str, version: int = 50) -> DataFrame:
    """The whole vendor extract that was current as of load ``version`` (repeats kept)."""
    vm = read_table(spark, root, "vendor_master")
    chosen = scalar(vm.filter(F.col("batch_id") <= version).agg(F.max("batch_id")))
    out = vm.filter(F.col("batch_id") == F.lit(chosen)) if chosen is not None else vm.limit(0)
    return conform(out, VENDOR_DDL)


def copy_vendor_master(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deep copy of the vendor-master history to ``target``, replacing any earlier copy."""
    target = target or work_path(spark, "copies", "vendor_master", unique=False)
    return write_table(conform(read_table(spark, root, "vendor_master"), VENDOR_DDL), target, mode="overwrite")


def vendor_links(vm: DataFrame) -> DataFrame:
    """(vendor_id, attribute) pairs for non-blank tax ids and bank accounts, attributes tagged by kind."""
    def attr(kind: str, c: str) -> DataFrame:
        return (vm.filter(F.col(c).isNotNull() & (strip_ws(c) != ""))
                .select("vendor_id", F.concat(F.lit(kind + ":"), F.col(c)).alias("attribute")))
    return attr("tax", "tax_id").unionByName(attr("bank", "bank_account")).distinct()


def vendor_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Vendors linked through shared tax ids or bank accounts, directly or through a chain."""
    vm = read_table(spark, root, "vendor_master")
    labels = connected_components(vendor_links(vm), "vendor_id", "attribute")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = (labels.join(sizes, "component").filter(F.col("cluster_size") >= 2)
           .select("vendor_id", F.col("component").alias("cluster_id"), "cluster_size"))
    return conform(out, "vendor_id string, cluster_id string, cluster_size bigint")
