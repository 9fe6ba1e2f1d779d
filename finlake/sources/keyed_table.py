"""A table that takes upserts without being rewritten whole.

Rows lie in buckets by a hash of their key. An upsert writes its rows to the buckets that their keys
fall into, as a new version ``version=<n>/bucket=<k>``, and leaves the files of all other buckets alone.
Of a key the rows of its newest version count. So that a bucket never has many files to read, every
second write of a bucket takes in the write before it, every fourth the three before it, and so on:
after ``n`` upserts a row was written about ``log2(n)`` times, not once for each of them. Nothing that
readers use is ever replaced, and writing a version again gives the same table, so an upsert that was
cut short can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.operators.merge import check_upsert_keys, upsert
from finlake.sources.tables import entries, exists


class KeyedTable:
    """A table of ``schema`` below ``path``, keyed by ``keys``, with one writer at a time.

    ``buckets`` is fixed for the life of the table. One task writes a bucket, so choose enough of
    them; an upsert of far fewer keys than buckets then touches a small part of the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets
        self.path = f"{path.rstrip('/')}/buckets={buckets}"
        others = [name for name, _ in entries(spark, path) if name != f"buckets={buckets}"] if exists(spark, path) else []
        if others:
            raise ValueError(f"{path} holds {others}, not a table of {buckets} buckets")
        #: Buckets written by each complete version.
        self._written = {version: self._numbers(f"version={version}", "bucket=") for version in self._numbers("", "version=")
                         if exists(spark, f"{self.path}/version={version}/_SUCCESS")}

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        path = f"{self.path}/{folder}"
        names = [name for name, _ in entries(self.spark, path)] if exists(self.spark, path) else []
        return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]

    def _no_key(self) -> Column:
        return F.greatest(*(F.col(k).isNull() for k in self.keys), F.lit(False))

    def _bucket(self) -> Column:
        """Bucket of a row. Rows without a full key match nothing and are spread by all their values."""
        return F.pmod(F.when(self._no_key(), F.xxhash64("*")).otherwise(F.xxhash64(*self.keys)), F.lit(self.buckets)).cast("int")

    def _writes(self, bucket: int, before: int | None) -> list[int]:
        """Versions that wrote the bucket, in order."""
        return [version for version in sorted(self._written)
                if (before is None or version < before) and bucket in self._written[version]]

    def _rows(self, files: Sequence[tuple[int, int]]) -> DataFrame:
        """Rows of the (version, bucket) pairs, with ``__version`` and ``__bucket``."""
        if not files:
            return self.spark.createDataFrame([], self.schema + ", __version bigint, __bucket int")
        place = lambda group: F.regexp_extract("_metadata.file_path", "/version=([0-9]+)/bucket=([0-9]+)/[^/]*$", group)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/version={version}/bucket={bucket}" for version, bucket in files)).select(
            "*", place(1).cast("bigint").alias("__version"), place(2).cast("int").alias("__bucket"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Each key's rows of its newest version; all rows without a full key."""
        of_key = Window.partitionBy("__bucket", *self.keys, F.when(self._no_key(), F.xxhash64("*")))
        return (rows.withColumn("__newest", F.max("__version").over(of_key))
                .filter(self._no_key() | (F.col("__version") == F.col("__newest"))).drop("__newest", "__version"))

    def read(self, before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table, or some of its buckets, as it is or was ``before`` a version."""
        files = []
        for bucket in range(self.buckets) if buckets is None else buckets:
            writes = self._writes(bucket, before)
            files += [(writes[n - 1], bucket) for n in _standing(len(writes))]
        rows = self._rows(files)
        single = len(files) == len({bucket for _, bucket in files})
        return (rows.drop("__version") if single else self._newest(rows)).drop("__bucket")

    def upsert(self, rows: DataFrame, version: int, update_cols: Sequence[str] | None = None, check: bool = True) -> None:
        """Upsert ``rows`` into the table as it was before ``version``, and write that version."""
        columns = self.spark.createDataFrame([], self.schema).columns
        rows = rows.select(*columns).persist()
        try:
            touched = {r.bucket for r in rows.select(self._bucket().alias("bucket")).distinct().collect()}
            if check:
                check_upsert_keys(self.read(version, touched), rows, self.keys)
            changed = rows
            if update_cols:
                matched = self.read(version, touched).join(rows.select(*self.keys).distinct(), self.keys, "left_semi")
                changed = upsert(matched.select(*columns), rows, self.keys, update_cols, check=False)
            taken_in = []
            for bucket in touched:
                writes = self._writes(bucket, version)
                stay = _standing(len(writes) + 1)[1:]
                taken_in += [(writes[n - 1], bucket) for n in _standing(len(writes)) if n not in stay]
            changed = changed.select("*", F.lit(version).cast("bigint").alias("__version"), self._bucket().alias("__bucket"))
            merged = self._newest(self._rows(taken_in).unionByName(changed).repartition("__bucket"))
            (merged.withColumnRenamed("__bucket", "bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{self.path}/version={version}"))
        finally:
            rows.unpersist()
        self._written[version] = sorted(touched)


def _standing(writes: int) -> list[int]:
    """Which of a bucket's writes, counted from 1, hold rows that no later write took in; newest first."""
    standing = []
    while writes:
        standing.append(writes)
        writes &= writes - 1
    return standing
