"""Layout jobs: rows unchanged, and the written files are laid out as promised."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import oracle
from finlake.operators.layout import compact
from finlake.plans import history
from finlake.plans.ledger import GL_COLUMNS


def file_ranges(path, column):
    out = []
    for f in glob.glob(f"{path}/**/*.parquet", recursive=True):
        md = pq.ParquetFile(f).metadata
        lo, hi = None, None
        for g in range(md.num_row_groups):
            rg = md.row_group(g)
            for c in range(rg.num_columns):
                col = rg.column(c)
                if col.path_in_schema == column and col.statistics is not None and col.statistics.has_min_max:
                    lo = col.statistics.min if lo is None else min(lo, col.statistics.min)
                    hi = col.statistics.max if hi is None else max(hi, col.statistics.max)
        out.append((f, lo, hi))
    return out


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_zorder_skips_files_on_either_column(spark, scratch):
    root = oracle.data_dir("sf0.1")
    out = f"{scratch}/z"
    result = history.zorder_gl(spark, root, out_path=out)
    gl = spark.read.parquet(f"{root}/gl_entries.parquet").select(*GL_COLUMNS)
    assert result.exceptAll(gl).count() == 0 and gl.exceptAll(result).count() == 0
    accounts = file_ranges(local(out), "account_code")
    assert len(accounts) >= 16
    half = len(accounts) / 2
    top = [r[0] for r in gl.groupBy("account_code").count().orderBy(F.desc("count")).limit(6).collect()
           if r[0] is not None and r[0] != "01010"]
    for code in top:
        hit = sum(1 for _, lo, hi in accounts if lo is not None and lo <= code <= hi)
        assert hit <= half, code
    dates = sorted(r[0] for r in gl.select("posting_date").filter("posting_date IS NOT NULL").collect())
    ranges = file_ranges(local(out), "posting_date")
    for start in (0.1, 0.45, 0.8):
        lo_d, hi_d = dates[int(start * len(dates))], dates[int((start + 0.1) * len(dates)) - 1]
        hit = sum(1 for _, lo, hi in ranges if lo is not None and lo <= hi_d and hi >= lo_d)
        assert hit <= half, (lo_d, hi_d, hit, len(ranges))


def test_compaction_one_file_per_load(spark, scratch):
    gl = spark.read.parquet(f"{oracle.data_dir('sf0.01')}/gl_entries.parquet").select(*GL_COLUMNS)
    small = f"{scratch}/small"
    gl.repartition(200).write.parquet(small)
    before = len(glob.glob(f"{local(small)}/*.parquet"))
    out = f"{scratch}/compact"
    compact(spark.read.parquet(small), out, "batch_id")
    files = glob.glob(f"{local(out)}/batch_id=*/*.parquet")
    per_batch = Counter(os.path.basename(os.path.dirname(f)) for f in files)
    assert max(per_batch.values()) == 1
    assert len(files) < before
    back = spark.read.parquet(out).select(*GL_COLUMNS)
    assert back.exceptAll(gl).count() == 0 and gl.exceptAll(back).count() == 0


def test_compaction_splits_only_large_loads(spark, scratch):
    df = spark.range(0, 5000).select((F.col("id") % 2).alias("batch_id"), F.col("id").alias("v"))
    df = df.filter((F.col("batch_id") == 0) | (F.col("v") < 100))
    out = f"{scratch}/compact_split"
    compact(df, out, "batch_id", max_rows_per_file=1000)
    counts = Counter(os.path.basename(os.path.dirname(f)) for f in glob.glob(f"{local(out)}/batch_id=*/*.parquet"))
    assert counts["batch_id=1"] == 1 and counts["batch_id=0"] >= 3
    assert spark.read.parquet(out).count() == df.count()


def test_zorder_files_are_sorted_on_the_interleaved_order(spark, scratch):
    from finlake.operators import layout

    gl = spark.read.parquet(f"{oracle.data_dir('sf0.01')}/gl_entries.parquet")
    out = f"{scratch}/zsorted"
    layout.zorder(gl, out, ["account_code", "posting_date"], files=16)
    bounds = layout.quantile_bounds(gl, ["account_code", "posting_date"], 256)
    z = layout.z_value([layout._rank(c, bounds[c]) for c in ["account_code", "posting_date"]], 8)
    files = glob.glob(f"{local(out)}/zcell=*/*.parquet")
    assert len(files) >= 16
    for f in files:
        zs = [r[0] for r in spark.read.parquet(f).withColumn("__i", F.monotonically_increasing_id())
              .orderBy("__i").select(z).collect()]
        assert zs == sorted(zs), f


def test_rewrites_leave_no_old_rows(spark, scratch):
    from finlake.operators import layout

    for write in (lambda df: layout.zorder(df, f"{scratch}/t", ["id"]), lambda df: layout.compact(df, f"{scratch}/t", "part")):
        for rows in (3000, 20):
            write(spark.range(rows).withColumn("part", F.col("id") % 7))
            assert spark.read.parquet(f"{scratch}/t").count() == rows
