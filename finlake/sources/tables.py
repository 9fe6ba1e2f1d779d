"""Reading the landed tables and writing result tables.

A tables root is a folder holding one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables root.

    Times in these tables are UTC instants and the jobs derive calendar dates and months from
    them, so the session time zone is pinned to UTC before any plan is built.
    """
    pin_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def pin_utc(spark: SparkSession) -> None:
    """Evaluate date and time expressions in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``, in any storage that Spark reaches."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def entries(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Name of every visible entry of the folder ``path``, and whether it is a folder. A missing folder raises."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [(entry.getPath().getName(), entry.isDirectory()) for entry in listed]
    return [(name, folder) for name, folder in names if name[0] not in "._"]


def write_table(df: DataFrame, path: str, keys: Sequence[str] | None = None,
                partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back, columns in input order.

    With ``keys`` each file is sorted by the keys. The producers here (windows and aggregations
    on those keys) already hash-partition by them, so the sort needs no extra shuffle and a key
    sits in exactly one file, with min/max statistics that let key lookups skip the others.
    Reading back cuts the lineage: later steps start from the written files.
    """
    spark = df.sparkSession
    out = df
    if keys:
        out = out.sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return it read back, so several branches of a plan share one
    computation instead of each recomputing it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
