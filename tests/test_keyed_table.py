"""Upserts into a keyed table write to the buckets that hold their keys, and few rows again."""

import pytest

from finlake.operators.merge import UpsertKeyError
from finlake.sources.keyed_table import KeyedTable

SCHEMA = "id bigint, name string, status string"


def files(table):
    return set(table.read().inputFiles())


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_untouched_buckets_keep_their_files(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=8)
    assert table.read().count() == 0
    table.upsert(spark.range(200).selectExpr("id", "concat('n', id) name", "'open' status"), 0)
    before = files(table)
    assert len(before) == 8

    table.upsert(spark.createDataFrame([(7, "n7", "paid")], SCHEMA), 1)
    assert len(before & files(table)) == 7
    want = sorted([(i, f"n{i}", "paid" if i == 7 else "open") for i in range(200)], key=repr)
    assert rows(table.read()) == want

    # Another reader finds the same table, and the one before the change.
    again = KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=8)
    assert rows(again.read()) == want
    assert again.read(before=1).filter("status = 'paid'").count() == 0
    # A change that is written again gives the same table.
    again.upsert(spark.createDataFrame([(7, "n7", "paid")], SCHEMA), 1)
    assert rows(again.read()) == want


def test_many_upserts_write_each_row_a_few_times(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=2)
    new, want = 20, {}
    for version in range(8):
        # New ids, one id of the version before, and a row without an id.
        batch = [(i, f"v{version}", "open") for i in range(version * new - (version > 0), (version + 1) * new)]
        table.upsert(spark.createDataFrame([*batch, (None, f"v{version}", None)], SCHEMA), version, check=False)
        want |= {row[0]: row for row in batch}
        if version in (2, 6, 7):
            no_id = [(None, f"v{v}", None) for v in range(version + 1)]
            assert rows(table.read()) == sorted([*want.values(), *no_id], key=repr)
    written = spark.read.parquet(f"{scratch}/buckets=2").filter("id IS NOT NULL").count()
    assert written <= 8 * (new + 1) * 3  # whole buckets each time: about 720 rows


def test_rows_without_a_key_are_added_and_single_columns_updated(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=4)
    table.upsert(spark.createDataFrame([(1, "a", "open"), (None, "x", "open"), (None, "x", "open"), (None, "y", None)], SCHEMA), 3)
    table.upsert(spark.createDataFrame([(1, "other", None), (2, "b", "open"), (None, "x", "open")], SCHEMA), 5, ["status"])
    assert rows(table.read()) == sorted([(1, "a", None), (2, "b", "open"), (None, "y", None)] + [(None, "x", "open")] * 3, key=repr)


def test_an_upsert_of_nothing_changes_nothing(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=4)
    table.upsert(spark.createDataFrame([(1, "a", "open")], SCHEMA), 0)
    table.upsert(spark.createDataFrame([], SCHEMA), 1)
    assert rows(KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=4).read()) == [(1, "a", "open")]


def test_faults_are_raised(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=4)
    with pytest.raises(UpsertKeyError):
        table.upsert(spark.createDataFrame([(1, "a", "open"), (1, "b", "open")], SCHEMA), 0)
    table.upsert(spark.createDataFrame([(1, "a", "open")], SCHEMA), 0)
    with pytest.raises(ValueError, match="buckets"):
        KeyedTable(spark, scratch, SCHEMA, ["id"], buckets=8)
