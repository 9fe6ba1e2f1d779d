"""Reports without reference SQL, checked against brute-force Python over the same rows."""

import json
import math
from collections import Counter, defaultdict

import duckdb
import pytest

import oracle
from finlake.plans import audit, bank, control, ledger, vendors

ROOT = "sf0.01"


def table(name, folder=ROOT):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT * FROM read_parquet('{oracle.data_dir(folder)}/{name}.parquet')").fetchdf()


def rank_fraction_ok(values, candidate, q, tol=0.01):
    n = len(values)
    le = sum(1 for v in values if v <= candidate)
    return abs(le / n - q) <= tol + 1.0 / n


def test_profile_within_five_percent(spark):
    gl = table("gl_entries")
    got = {r.column_name: r for r in ledger.profile_gl_columns(spark, oracle.data_dir(ROOT)).collect()}
    assert list(got) == ledger.GL_COLUMNS
    for c in ledger.GL_COLUMNS:
        exact = gl[c].dropna().nunique()
        r = got[c]
        assert r.rows == len(gl) and r.nulls == int(gl[c].isna().sum())
        assert abs(r.approx_distinct - exact) <= 0.05 * exact, c


def test_amount_quantiles_rank_error(spark):
    silver = ledger.silver_lines(spark, oracle.data_dir(ROOT)).select("account_code", "amount").collect()
    by_acct = defaultdict(list)
    for r in silver:
        by_acct[r.account_code].append(r.amount)
    got = ledger.approx_amount_quantiles(spark, oracle.data_dir(ROOT)).collect()
    assert {r.account_code for r in got} == {a for a, v in by_acct.items() if len(v) >= 100}
    for r in got:
        vals = by_acct[r.account_code]
        assert r.lines == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_fraction_ok(vals, v, q), (r.account_code, q)


def test_heavy_hitters_bounds(spark):
    gl = table("gl_entries")
    counts = Counter(None if isinstance(v, float) and math.isnan(v) else v for v in gl["account_code"])
    total = len(gl)
    got = {r.account_code: r.approx_lines for r in ledger.heavy_hitter_accounts(spark, oracle.data_dir(ROOT)).collect()}
    for code, n in counts.items():
        if n / total >= 0.011:
            assert code in got
        if n / total < 0.009:
            assert code not in got
    for code, n in got.items():
        assert abs(n - counts[code]) <= 0.001 * total


def test_run_duration_percentiles_rank_error(spark):
    runs = audit.run_status(spark, oracle.data_dir(ROOT)).filter("duration_seconds IS NOT NULL").collect()
    by_layer = defaultdict(list)
    for r in runs:
        by_layer[r.layer].append(r.duration_seconds)
    for r in audit.run_duration_percentiles(spark, oracle.data_dir(ROOT)).collect():
        vals = by_layer[r.layer]
        assert r.runs == len(vals)
        assert rank_fraction_ok(vals, r.p50_seconds, 0.5) and rank_fraction_ok(vals, r.p95_seconds, 0.95)


def test_audit_sample_is_bernoulli_and_seeded(spark):
    root = oracle.data_dir("sf0.1")
    silver = ledger.silver_lines(spark, root)
    per_entity = {r[0]: r[1] for r in silver.groupBy("entity_code").count().collect()}
    sample = ledger.audit_sample_gl(spark, root)
    keys = [(r.journal_id, r.line_no) for r in sample.select("journal_id", "line_no").collect()]
    assert len(keys) == len(set(keys))
    assert sample.exceptAll(silver.select(*ledger.GL_COLUMNS)).count() == 0
    chosen = Counter(r[0] for r in sample.select("entity_code").collect())
    for e, n in per_entity.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(chosen.get(e, 0) - mean) <= 4 * sd + 1, e
    again = {(r.journal_id, r.line_no) for r in ledger.audit_sample_gl(spark, root).collect()}
    other = {(r.journal_id, r.line_no) for r in ledger.audit_sample_gl(spark, root, seed=7).collect()}
    assert again == set(keys) and other != set(keys)


def test_distinct_counterparties_within_five_percent(spark):
    txns = bank.bank_transactions(spark, oracle.data_dir(ROOT)).filter("booked IS NOT NULL").collect()
    exact = defaultdict(set)
    lines = Counter()
    for t in txns:
        key = (t.account, t.booked.replace(day=1))
        lines[key] += 1
        if t.counterparty_name is not None:
            exact[key].add(t.counterparty_name)
    for r in bank.approx_distinct_counterparties(spark, oracle.data_dir(ROOT)).collect():
        key = (r.account, r.month)
        assert r.transactions == lines[key]
        assert abs(r.approx_counterparties - len(exact[key])) <= 0.05 * len(exact[key])


def _strict_object(text):
    if text is None:
        return None
    t = text.strip()
    if not t:
        return None
    try:
        value = json.loads(t)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_schema_drift_matches_python_json(spark):
    lines = table("bank_lines")
    seen = {}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    for _, r in lines.iterrows():
        obj = _strict_object(r.payload)
        if obj is None:
            continue
        for k, v in obj.items():
            kind = kinds.get(type(v), "number")
            s = seen.setdefault(k, [r.batch_id, r.batch_id, 0, set()])
            s[0], s[1], s[2] = min(s[0], r.batch_id), max(s[1], r.batch_id), s[2] + 1
            s[3].add(kind)
    got = {r.field_name: [r.first_batch, r.last_batch, r.lines, set(r.json_types)]
           for r in bank.bank_schema_drift(spark, oracle.data_dir(ROOT)).collect()}
    assert got == seen


def test_rules_expand_matches_python_json(spark):
    rows = table("file_sources")
    rows = rows.sort_values(["updated_at", "dq_rules"], ascending=False, na_position="last")
    current = rows.groupby("source_id", sort=False).head(1)
    expected = []
    for _, r in current.iterrows():
        text = (r.dq_rules or "").strip() if isinstance(r.dq_rules, str) else ""
        if text in ("", "{}"):
            continue
        obj = _strict_object(text)
        if obj is None:
            expected.append((r.source_id, 1, "invalid_rules"))
            continue
        names = [f"null_check:{c}" for c in obj.get("null_cols", [])]
        names += ["min_row_count"] if "min_rows" in obj else []
        names += [f"range_check:{c}" for c in obj.get("value_ranges", {})]
        names += [f"referential_check:{c}" for c in obj.get("referential", {})]
        expected += [(r.source_id, i + 1, n) for i, n in enumerate(names)]
    got = [(r.source_id, r.check_seq, r.check_name)
           for r in control.dq_rules_expand(spark, oracle.data_dir(ROOT)).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_vendor_clusters_match_union_find(spark, folder):
    vm = table("vendor_master", folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for _, r in vm.iterrows():
        for kind, v in (("tax", r.tax_id), ("bank", r.bank_account)):
            if isinstance(v, str) and v.strip():
                owners[(kind, v)].add(r.vendor_id)
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for v in {v for ids in owners.values() for v in ids}:
        groups[find(v)].add(v)
    expected = {(v, min(g), len(g)) for g in groups.values() if len(g) >= 2 for v in g}
    got = {tuple(r) for r in vendors.vendor_duplicate_clusters(spark, oracle.data_dir(folder)).collect()}
    assert got == expected


def test_dq_by_batch_matches_per_batch_counts(spark):
    from finlake.plans import quality

    got = {(r.source_id, r.batch_id, r.check_name): (r.passed, r.observed)
           for r in quality.dq_report_by_batch(spark, oracle.data_dir(ROOT)).collect()}
    gl = table("gl_entries")
    chart = set(table("chart_of_accounts")["account_code"])
    for batch, rows in gl.groupby("batch_id"):
        null_j = int(rows["journal_id"].isna().sum())
        outside = int(((rows["amount"].astype(float) < -9999999) | (rows["amount"].astype(float) > 9999999)).sum())
        orphans = int(sum(1 for a in rows["account_code"] if isinstance(a, str) and a not in chart))
        assert got[("gl_entries", batch, "null_check:journal_id")] == (null_j == 0, null_j)
        assert got[("gl_entries", batch, "min_row_count")] == (len(rows) >= 500, len(rows))
        assert got[("gl_entries", batch, "range_check:amount")] == (outside == 0, outside)
        assert got[("gl_entries", batch, "referential_check:account_code")] == (orphans == 0, orphans)
        failed = sum(1 for k, v in got.items() if k[0] == "gl_entries" and k[1] == batch
                     and k[2] != "overall" and not v[0])
        assert got[("gl_entries", batch, "overall")] == (failed == 0, failed)


def test_anomaly_scores_cover_every_journal_once(spark):
    root = oracle.data_dir(ROOT)
    scores = ledger.journal_anomaly_scores(spark, root).collect()
    silver = ledger.silver_lines(spark, root).select("journal_id", "amount").collect()
    net = defaultdict(float)
    for r in silver:
        net[r.journal_id] += float(r.amount)
    assert sorted(r.journal_id for r in scores) == sorted(net)
    for r in scores:
        assert r.score >= 0
        assert r.unbalanced == (abs(net[r.journal_id]) > 0.005)
