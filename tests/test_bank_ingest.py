"""Loads of a small bank feed; all lines are made up for the tests."""

import json

from finlake.functions.json import names_in
from finlake.plans.bank_ingest import ingest_bank_lines
from finlake.sources.audit_log import AuditLog


def load(spark, scratch, rows):
    lines = spark.createDataFrame([(f"f{batch}", n, text, batch) for n, (batch, text) in enumerate(rows, 1)],
                                  "source_file string, line_no int, payload string, batch_id bigint")
    return ingest_bank_lines(spark, lines, f"{scratch}/raw", f"{scratch}/bad", AuditLog(spark, f"{scratch}/audit"))


def test_any_field_becomes_a_column(spark, scratch):
    odd = {"txn_id": "t2", "value-date": "2024-01-05", "a b`c": [1, {"x": None}], "Memo": "upper", "batch_id": 7, "": "no name", "_load_id": 9}
    table = load(spark, scratch, [(1, '{"txn_id": "t1", "amount": "1.50"}'), (2, json.dumps(odd)), (2, "{broken"), (2, "")])
    first, second = table.orderBy("_load_id").collect()
    assert (first.txn_id, str(first.amount), first["value-date"], first.tags, first.category) == ("t1", "1.50", None, None, None)
    assert [second[c] for c in ("value-date", "a b`c", "Memo_", "batch_id_", "_", "_load_id_")] == [
        "2024-01-05", '[1,{"x":null}]', "upper", "7", "no name", "9"]
    assert second._load_id == 2 and spark.read.parquet(f"{scratch}/bad").count() == 2


def test_new_field_in_a_file_that_lands_twice(spark, scratch):
    spark.createDataFrame([("f", n, '{"txn_id": "t", "channel": "web"}', batch) for n in (1, 2) for batch in (1, 2)],
                          "source_file string, line_no int, payload string, batch_id bigint").createOrReplaceTempView("feed")
    table = ingest_bank_lines(spark, spark.table("feed"), f"{scratch}/raw", f"{scratch}/bad", AuditLog(spark, f"{scratch}/audit"))
    assert [(r._load_id, r["count"]) for r in table.groupBy("_load_id").count().orderBy("_load_id").collect()] == [(1, 2), (2, 2)]
    assert table.filter("channel = 'web'").count() == 4


def test_later_load_widens_the_table(spark, scratch):
    load(spark, scratch, [(1, '{"txn_id": "a"}')])
    table = load(spark, scratch, [(2, '{"txn_id": "b", "channel": "web"}')])
    assert [(r.txn_id, r.channel) for r in table.orderBy("txn_id").collect()] == [("a", None), ("b", "web")]
    assert load(spark, f"{scratch}/none", [(1, "")]).count() == 0


def test_names_in_type_descriptions():
    assert names_in("OBJECT<a: BIGINT, `OBJECT<``b`: OBJECT<c: VOID>, `d e`: ARRAY<VARIANT>>") == ["a", "OBJECT<`b", "d e"]
    assert names_in("VOID") == names_in("VARIANT") == names_in(None) == []
