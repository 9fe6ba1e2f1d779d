"""Physical layout jobs: compaction into few large files and Z-order clustering.

Both rewrite a table to a new location without changing any row. Compaction sizes the
number of files per partition from a per-partition row count (one small aggregate) and spreads
a partition's rows over that many writer tasks by hash, so no single task writes a huge
partition. Z-order maps each clustering column to quantile ranks from a bounded sample,
interleaves their bits and writes one folder per cell of the interleaved space, so per-file
min/max statistics of every clustering column stay narrow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact(df: DataFrame, path: str, partition_col: str, max_rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by ``partition_col`` with one file per partition unless a
    partition holds more than ``max_rows_per_file`` rows (then about that many rows per file)."""
    counts = df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("__rows"))
    files = counts.select(partition_col,
                          F.greatest(F.lit(1), F.ceil(F.col("__rows") / F.lit(max_rows_per_file))).alias("__files"))
    sized = df.join(F.broadcast(files), partition_col)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("__files"))
    spread = sized.withColumn("__bucket", bucket).repartition(partition_col, "__bucket").drop("__bucket", "__files")
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(partition_col).parquet(path))


def quantile_bounds(df: DataFrame, cols: Sequence[str], buckets: int,
                    sample_rows: int = 20_000, total: int | None = None) -> dict[str, list]:
    """Bucket boundaries per column from one random sample of about ``sample_rows`` rows.

    This is the same sampling Spark's range partitioning uses; only the sample reaches the
    driver, never the table.
    """
    total = df.count() if total is None else total
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = df.select(*cols).sample(fraction=fraction, seed=17).collect()
    bounds = {}
    for i, c in enumerate(cols):
        values = sorted(r[i] for r in sample if r[i] is not None)
        bounds[c] = ([values[min(len(values) - 1, (k * len(values)) // buckets)] for k in range(1, buckets)]
                     if values else [])
    return bounds


def _rank(col: str, bounds: list) -> Column:
    """Number of boundaries below the value: an order-preserving bucket in [0, len(bounds)].

    Built as a balanced tree of comparisons, so each value costs log2(len(bounds)) comparisons
    in generated code.
    """
    c = F.col(col)

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(F.lit(bounds[mid - 1]) < c, build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(bounds)) if bounds else F.lit(0)


def z_value(ranks: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each rank (Morton order)."""
    n = len(ranks)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i, r in enumerate(ranks):
            z = z.bitwiseOR(F.shiftleft(F.bit_get(r.cast("long"), F.lit(bit)).cast("long"), bit * n + (n - 1 - i)))
    return z


def zorder(df: DataFrame, path: str, cols: Sequence[str], files: int = 64, bits: int = 8,
           rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` to ``path`` clustered on ``cols`` by Z-order.

    Each column becomes a ``bits``-bit quantile rank; the ranks' bits are interleaved into a
    Z-value. The top bits of the Z-value name a cell (a box of the column space, at least
    ``files`` cells); rows are written partitioned by cell (folder ``zcell=<n>``), range
    partitioned and sorted on the Z-value inside, so no file spans two cells and each file's
    min/max statistics stay inside its cell's box on every clustering column. The number of
    writer tasks grows with the row count (about ``rows_per_file`` rows each).
    """
    n = len(cols)
    cell_bits = max(1, math.ceil(math.log2(max(files, 2)) / n))
    total = df.count()
    tasks = max(files, math.ceil(total / rows_per_file))
    bounds = quantile_bounds(df, cols, 1 << bits, total=total)
    ranks = [_rank(c, bounds[c]) for c in cols]
    with_z = (df.withColumn("__z", z_value(ranks, bits))
              .withColumn("zcell", F.shiftright(F.col("__z"), n * (bits - cell_bits))))
    # Sorting by cell first meets the partitioned writer's required order, so it adds no sort of
    # its own and each file keeps the Z order (the cell is the Z-value's top bits).
    (with_z.repartitionByRange(tasks, "__z").sortWithinPartitions("zcell", "__z", *cols).drop("__z")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("zcell").parquet(path))
