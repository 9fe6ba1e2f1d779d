"""Raw loads on small landings built here (all rows, sources and paths are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from finlake.plans.control import  expand_rules
from finlake.operators.quality import checks_for, quality_report

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def control_row(source_id, path, fmt="csv", load_type="incremental", mark_col="d", header=True,
                is_active=True, delimiter=","):
    return (source_id, path, fmt, delimiter, header, f"bronze.{source_id}", load_type, mark_col, None, None,
            is_active, T0, T0)


def write_landing(spark, rows, schema, path, load_id, fmt="csv", header=True):
    df = spark.createDataFrame(rows, schema)
    w = df.coalesce(1).write.mode("overwrite")
    target = f"{path}/load_id={load_id}"
    if fmt == "csv":
        w.option("header", header).csv(target)
    else:
        w.format(fmt).save(target)


def test_no_rules_pass_with_no_checks(spark):
    ctl = spark.createDataFrame([("n", None, T0), ("e", "", T0), ("o", "{}", T0), ("u", '{"other": 1}', T0)],
                                "source_id string, dq_rules string, updated_at timestamp")
    rules = expand_rules(ctl)
    assert rules.count() == 0
    df = spark.createDataFrame([(1,)], "x int")
    for sid in ("n", "e", "o", "u"):
        report = quality_report(df, checks_for(rules, sid), lambda t: None).collect()
        assert [(r.check_name, r.passed, r.observed) for r in report] == [("overall", True, 0)]
