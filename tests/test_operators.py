"""Edge cases of the reusable operators, on small rows built here (all values made up)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finlake.functions.json import is_json_object
from finlake.functions.text import clean_text, strict_iso_date, strict_money, strip_ws
from finlake.operators.graph import connected_components
from finlake.operators.history import current_in, expire_versions, state_as_of, with_validity
from finlake.operators.keys import latest_per_key
from finlake.operators.merge import UpsertKeyError, upsert
from finlake.operators.quality import Check, quality_report
from finlake.operators.scd import change_events, scd2_versions
from finlake.plans.control import expand_rules

UTC = dt.timezone.utc


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_text_cleaning(spark):
    df = spark.createDataFrame([("  a b\t",), (" 　",), ("",), (None,), ("x",)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["a b", None, None, None, "x"]


def test_strict_casts(spark):
    df = spark.createDataFrame(
        [("1234.50", "2024-02-29"), ("-12", "2024-02-30"), ("1,234.50", "15/01/2024"), ("N/A", "2024-1-05"),
         ("1.234", "20240-01-05"), ("007", "2023-12-31")], "m string, d string")
    got = rows(df.select(strict_money("m"), strict_iso_date("d")))
    assert got == [(Decimal("1234.50"), dt.date(2024, 2, 29)), (Decimal("-12.00"), None), (None, None),
                   (None, None), (None, None), (Decimal("7.00"), dt.date(2023, 12, 31))]


def test_json_object_check(spark):
    texts = ['{"a":1}', ' {"b":[1,2]} ', '{"a":1', '[1]', '5', '', None, '{"a":1} x', '{}', '"s"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_json_object("t")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True, False]


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, 10, None), (1, 10, "b"), (1, 5, "z"), (2, None, "a"), (None, 1, "n"),
                                (None, 2, "m")], "k int, t int, v string")
    got = rows(latest_per_key(df, ["k"], ["t", "v"]), ["k"])
    assert got == [(None, 2, "m"), (1, 10, "b"), (2, None, "a")]
    kept = rows(latest_per_key(df, ["k"], ["t", "v"], keep_null_keys=True), ["k", "t"])
    assert kept == [(None, 1, "n"), (None, 2, "m"), (1, 10, "b"), (2, None, "a")]


UPSERT_SCHEMA = "id int, name string, amount int"
TARGET = [(1, "a", 10), (2, "b", 20), (None, "n", 0)]
SOURCE = [(2, None, 21), (3, "c", 30), (None, "m", 1)]


def test_upsert_all_columns(spark):
    t = spark.createDataFrame(TARGET, UPSERT_SCHEMA)
    s = spark.createDataFrame(SOURCE, UPSERT_SCHEMA)
    got = sorted(rows(upsert(t, s, ["id"])), key=str)
    assert got == sorted([(1, "a", 10), (2, None, 21), (3, "c", 30), (None, "n", 0), (None, "m", 1)], key=str)


def test_upsert_listed_columns(spark):
    t = spark.createDataFrame(TARGET, UPSERT_SCHEMA)
    s = spark.createDataFrame(SOURCE, UPSERT_SCHEMA)
    got = sorted(rows(upsert(t, s, ["id"], ["amount"])), key=str)
    assert got == sorted([(1, "a", 10), (2, "b", 21), (3, "c", 30), (None, "n", 0), (None, "m", 1)], key=str)


def test_upsert_rejects_ambiguous_keys(spark):
    t = spark.createDataFrame(TARGET, UPSERT_SCHEMA)
    with pytest.raises(UpsertKeyError):
        upsert(t, spark.createDataFrame([(2, "x", 1), (2, "y", 2)], UPSERT_SCHEMA), ["id"]).collect()
    t2 = spark.createDataFrame(TARGET + [(2, "dup", 0)], UPSERT_SCHEMA)
    with pytest.raises(UpsertKeyError):
        upsert(t2, spark.createDataFrame([(2, "x", 1)], UPSERT_SCHEMA), ["id"]).collect()


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], UPSERT_SCHEMA)
    s = spark.createDataFrame([(2, "x", 5), (3, "c", 30)], UPSERT_SCHEMA)
    once = upsert(t, s, ["id"])
    twice = upsert(once, s, ["id"])
    assert sorted(rows(once)) == sorted(rows(twice))


def _report(spark, df, checks, lookups=None):
    lookups = lookups or {}
    return {r.check_name: (r.passed, r.observed, r.detail)
            for r in quality_report(df, checks, lambda t: lookups[t]).collect()}


def test_null_and_range_checks(spark):
    df = spark.createDataFrame([("x", 0.0), ("", 10.0), (None, -1.0), ("y", 11.0), ("z", None),
                                ("w", float("nan"))], "c string, v double")
    rep = _report(spark, df, [Check(1, "null_check:c", "c"), Check(2, "range_check:v", "v", min_value=0, max_value=10)])
    assert rep["null_check:c"] == (False, 1, "1 nulls in 'c'")
    assert rep["range_check:v"] == (False, 3, "3 values outside range in 'v'")
    assert rep["overall"][:2] == (False, 2)


def test_empty_input_fails_only_row_count(spark):
    df = spark.createDataFrame([], "c string, v double")
    rep = _report(spark, df, [Check(1, "null_check:c", "c"), Check(2, "min_row_count", min_rows=1),
                              Check(3, "range_check:v", "v", min_value=0, max_value=1)])
    assert rep["null_check:c"][0] and rep["range_check:v"][0]
    assert rep["min_row_count"] == (False, 0, "0 rows found, minimum: 1")


def test_referential_and_missing_column(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,), ("B",)], "k string")
    lookup = spark.createDataFrame([("A",), ("A",)], "key string")
    rep = _report(spark, df, [Check(1, "referential_check:k", "k", lookup="ref.key"),
                              Check(2, "null_check:missing", "missing")], {"ref": lookup})
    assert rep["referential_check:k"] == (False, 2, "2 orphans in 'k'")
    assert rep["null_check:missing"][:2] == (False, None)


def test_rules_expand(spark):
    ctl = spark.createDataFrame([
        ("s1", '{"null_cols":["a","b"],"min_rows":5,"value_ranges":{"z":{"min":1,"max":2},"a":{"min":0,"max":9}},'
               '"referential":{"b":"t.k"},"other":1}', dt.datetime(2024, 1, 1)),
        ("s2", None, dt.datetime(2024, 1, 1)), ("s3", "", dt.datetime(2024, 1, 1)),
        ("s4", "{}", dt.datetime(2024, 1, 1)), ("s5", '{"other": 1}', dt.datetime(2024, 1, 1)),
        ("s6", '{"min_rows": 10', dt.datetime(2024, 1, 1)),
        ("s7", '{"min_rows": 1}', dt.datetime(2024, 1, 1)), ("s7", '{"min_rows": 2}', dt.datetime(2024, 1, 2)),
    ], "source_id string, dq_rules string, updated_at timestamp")
    got = rows(expand_rules(ctl).select("source_id", "check_seq", "check_name", "min_rows", "min_value", "lookup"),
               ["source_id", "check_seq"])
    assert got == [
        ("s1", 1, "null_check:a", None, None, None), ("s1", 2, "null_check:b", None, None, None),
        ("s1", 3, "min_row_count", 5, None, None), ("s1", 4, "range_check:z", None, 1.0, None),
        ("s1", 5, "range_check:a", None, 0.0, None), ("s1", 6, "referential_check:b", None, None, "t.k"),
        ("s6", 1, "invalid_rules", None, None, None), ("s7", 1, "min_row_count", 2, None, None)]


HIST_SCHEMA = "k int, v string, load_id int, landed_at timestamp"


def _history(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    return spark.createDataFrame([(1, "a", 0, t[0]), (1, "b", 1, t[1]), (1, "c", 2, t[2]),
                                  (2, "x", 0, t[0]), (None, "n", 1, t[1])], HIST_SCHEMA)


def test_as_of_reads(spark):
    h = _history(spark)
    v0 = rows(state_as_of(h, ["k"], ["landed_at"], version_col="load_id", version=0), ["k"])
    assert v0 == [(1, "a", 0, dt.datetime(2024, 1, 1)), (2, "x", 0, dt.datetime(2024, 1, 1))]
    at = state_as_of(h, ["k"], ["landed_at"], time_col="landed_at", as_of=dt.datetime(2024, 1, 2, 12, tzinfo=UTC))
    assert sorted(r.v for r in at.collect()) == ["b", "n", "x"]
    both = state_as_of(h, ["k"], ["landed_at"], version_col="load_id", version=0, time_col="landed_at",
                       as_of=dt.datetime(2024, 1, 9, tzinfo=UTC))
    assert sorted(r.v for r in both.collect()) == ["a", "x"]
    with pytest.raises(ValueError):
        state_as_of(h, ["k"], ["landed_at"], version_col="load_id", time_col="landed_at")


def test_every_restore_is_a_filter(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, 4, None]), rng.choice("ab"), version + rng.choice([0, 0, 3]), version, n)
            for n, version in enumerate(sorted(rng.choices(range(8), k=120)))]
    history = spark.createDataFrame(rows, "k int, j string, landed int, load_id int, n int")
    prepared = with_validity(history, ["k", "j"], ["landed", "n"], "load_id").cache()
    for version in range(-1, 9):
        expected = state_as_of(history, ["k", "j"], ["landed", "n"], version_col="load_id", version=version)
        found = prepared.filter(current_in(version, "load_id")).drop("superseded_in")
        assert sorted(r.n for r in found.collect()) == sorted(r.n for r in expected.collect())


def test_expiry_keeps_as_of_reads_after_cutoff(spark):
    h = _history(spark)
    cutoff = dt.datetime(2024, 1, 2, 12, tzinfo=UTC)
    kept = expire_versions(h, ["k"], "landed_at", cutoff)
    assert sorted(r.v for r in kept.collect()) == ["b", "c", "n", "x"]
    for day in (3, 4):
        at = dt.datetime(2024, 1, day, tzinfo=UTC)
        full = state_as_of(h, ["k"], ["landed_at"], time_col="landed_at", as_of=at)
        cut = state_as_of(kept, ["k"], ["landed_at"], time_col="landed_at", as_of=at)
        assert sorted(rows(full), key=str) == sorted(rows(cut), key=str)


def _snapshots(spark):
    snaps = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 8)),
                                   (3, dt.datetime(2024, 1, 15)), (4, dt.datetime(2024, 1, 22))],
                                  "snap int, at timestamp")
    data = spark.createDataFrame([
        ("A", "x", 1), ("A", "x", 2), ("A", "y", 3), ("A", "y", 4),   # change at 3
        ("B", None, 1), ("B", None, 2),                                # gone from 3 on
        ("C", "z", 1), ("C", "z", 3), ("C", "z", 4),                   # absent at 2, back at 3
        ("D", "w", 4),                                                 # new at 4
    ], "key string, val string, snap int")
    return data, snaps


def test_scd2_versions(spark):
    data, snaps = _snapshots(spark)
    got = rows(scd2_versions(data, snaps, "key", "snap", "at", ["val"]), ["key", "valid_from"])
    d = lambda day: dt.datetime(2024, 1, day)
    assert got == [("A", "x", d(1), d(15), False), ("A", "y", d(15), None, True),
                   ("B", None, d(1), d(15), False),
                   ("C", "z", d(1), d(8), False), ("C", "z", d(15), None, True),
                   ("D", "w", d(22), None, True)]


def test_change_events(spark):
    data, snaps = _snapshots(spark)
    got = rows(change_events(data, snaps, "key", "snap", ["val"]), ["key", "snap"])
    assert got == [("A", 1, "insert", []), ("A", 3, "update", ["val"]), ("B", 1, "insert", []),
                   ("B", 3, "delete", []), ("C", 1, "insert", []), ("C", 2, "delete", []),
                   ("C", 3, "insert", []), ("D", 4, "insert", [])]


def test_connected_components_match_brute_force(spark):
    links = [("v1", "t1"), ("v2", "t1"), ("v2", "b7"), ("v3", "b7"), ("v4", "t9"), ("v5", "t5"), ("v6", "t5"),
             ("v7", "x"), ("v8", "y"), ("v8", "x"), ("v9", "y")]
    df = spark.createDataFrame(links, "node string, attr string")
    got = dict(rows(connected_components(df, "node", "attr")))
    # brute force: union-find over the same links
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_attr = {}
    for n, a in links:
        by_attr.setdefault(a, []).append(n)
    for ns in by_attr.values():
        for n in ns[1:]:
            ra, rb = find(ns[0]), find(n)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n, _ in links:
        members.setdefault(find(n), set()).add(n)
    expected = {n: min(group) for group in members.values() for n in group}
    assert got == expected


def test_strip_ws_keeps_inner_text(spark):
    df = spark.createDataFrame([("\n  line one\r\n",)], "s string")
    assert df.select(strip_ws("s")).first()[0] == "line one"
    assert df.select(F.length(strip_ws("s"))).first()[0] == 8


def test_dq_report_scans_the_ledger_once(spark):
    import oracle
    from finlake.plans import quality

    plan = quality.dq_report_gl(spark, oracle.data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("gl_entries.parquet") == 1


def test_upsert_matches_dict_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.integers(0, 6))
    row = st.tuples(keys, st.sampled_from(["a", "b", None]), st.integers(0, 9))

    @settings(max_examples=12, deadline=None)
    @given(st.lists(row, max_size=6), st.lists(row, max_size=6), st.booleans())
    def check(target_rows, source_rows, status_only):
        # Plain equality on keys: unique non-NULL keys on each side, NULL keys may repeat.
        def unique(rs):
            seen, out = set(), []
            for r in rs:
                if r[0] is None or r[0] not in seen:
                    out.append(r)
                    seen.add(r[0])
            return out
        target_rows, source_rows = unique(target_rows), unique(source_rows)
        t = spark.createDataFrame(target_rows, UPSERT_SCHEMA)
        s = spark.createDataFrame(source_rows, UPSERT_SCHEMA)
        got = sorted(rows(upsert(t, s, ["id"], ["amount"] if status_only else None)), key=str)
        by_key = {r[0]: r for r in source_rows if r[0] is not None}
        expected = []
        for r in target_rows:
            if r[0] is not None and r[0] in by_key:
                src = by_key.pop(r[0])
                expected.append((r[0], r[1], src[2]) if status_only else src)
            else:
                expected.append(r)
        expected += list(by_key.values()) + [r for r in source_rows if r[0] is None]
        assert got == sorted(expected, key=str)

    check()


def test_account_ancestors_of_a_deep_chart(spark):
    from finlake.plans.ledger import account_ancestors

    chain = spark.range(1, 12).selectExpr("string(id) account_code", "if(id > 1, string(id - 1), null) parent_code")
    assert account_ancestors(chain).count() == 11 * 12 // 2
    with pytest.raises(ValueError):
        account_ancestors(spark.createDataFrame([("a", "b"), ("b", "a")], "account_code string, parent_code string"))


def test_json_object_is_one_complete_object(spark):
    from finlake.functions.json import is_json_object

    # Texts broken on purpose for this test.
    cases = {'{"a":1}': True, ' {"a":{"b":[1,2]}} ': True, "{}": True, '{"a":1}{"b":2}': False, '{"a":1} }': False,
             "{'a':1}": False, '{"a":1}] }': False, '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False, "": False, None: False}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in found} == cases
