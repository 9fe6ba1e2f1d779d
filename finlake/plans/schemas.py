"""Schema inference on a source's first load, stored for later loads.

Inference reads the landing's text once and decides each column's type with one aggregate
(see ``infer_text_types``). The result is stored in a schema table keyed by source, next to the
control table; later loads read with the stored schema instead of inferring again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.sources.readers import infer_text_types, read_files
from finlake.sources.tables import exists

INFERRED_DDL = "position int, column_name string, data_type string"


def infer_source_schema(spark: SparkSession, file_format: str, path: str, columns: list[str],
                        header: bool | None = True, delimiter: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Infer the types of ``columns`` of a text landing, read as text."""
    text_schema = ", ".join(f"{c} string" for c in columns)
    df = read_files(spark, file_format, path, text_schema, header, delimiter, options)
    return infer_text_types(df.select(*columns))


class SchemaStore:
    """Inferred schemas by source, as Parquet at ``path`` (one folder per source)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def save(self, source_id: str, inferred: DataFrame, at: dt.datetime | None = None) -> DataFrame:
        stamp = at or dt.datetime.now(dt.timezone.utc)
        out = inferred.withColumn("inferred_at", F.lit(stamp).cast("timestamp"))
        out.write.mode("overwrite").parquet(f"{self.path}/source_id={source_id}")
        return self.spark.read.parquet(f"{self.path}/source_id={source_id}")

    def types(self, source_id: str) -> dict[str, str] | None:
        """The stored type of each column, in order; None for a source without a stored schema."""
        path = f"{self.path}/source_id={source_id}"
        if not exists(self.spark, path):
            return None
        return {r.column_name: r.data_type for r in self.spark.read.parquet(path).orderBy("position").collect()}
