"""Streaming jobs on small arrival files built here (all events and lines are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

from finlake.plans.ledger import GL_DDL
from finlake.sources.audit_log import EVENT_DDL
from finlake.streaming.audit_stream import stream_failure_alerts, stream_run_status
from finlake.streaming.bank_stream import LINE_DDL, stream_bank_dedupe
from finlake.streaming.common import STATE_PARTITIONS
from finlake.streaming.ledger_stream import stream_daily_totals


def arrivals(spark, rows, schema, folder, batches, first=0):
    """Write each group of rows as its own file, in order, so each becomes one micro-batch."""
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    out = jvm.org.apache.hadoop.fs.Path(f"{folder}/files")
    fs.mkdirs(out)
    for i, part in enumerate(batches, first):
        staging = f"{folder}/staging{i:03d}"
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(staging)
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
            if st.getPath().getName().endswith(".parquet"):
                dst = jvm.org.apache.hadoop.fs.Path(out, f"b{i:03d}.parquet")
                fs.rename(st.getPath(), dst)
                fs.setTimes(dst, 1_700_000_000_000 + i * 1000, -1)
    return f"{folder}/files"


def test_daily_totals_drop_only_rows_past_the_allowance(spark, scratch):
    d = dt.date
    line = lambda day, amt, batch: ("J", 1, "E1", "01010", None, amt and Decimal(amt), "USD", day, None, "f", None, batch)
    rows = [line(d(2024, 1, 1), "1.00", 1), line(d(2024, 1, 5), "2.00", 1),
            line(d(2024, 1, 20), "3.00", 2),
            line(d(2024, 1, 2), "5.00", 3),    # day ended Jan 3, watermark Jan 13: dropped
            line(d(2024, 1, 14), "7.00", 3),   # day ends Jan 15 > Jan 13: kept
            line(None, "9.00", 3),             # no event time: dropped
            line(d(2024, 1, 20), None, 3)]     # no amount: counts as a line
    totals = lambda: sorted((r.posting_date.day, r.lines, r.amount_total) for r in stream_daily_totals(
        spark, landing, GL_DDL, f"{scratch}/final", f"{scratch}/ck").collect())
    landing = arrivals(spark, rows, GL_DDL, f"{scratch}/in", [[0, 1], [2]])
    first = [(1, 1, Decimal("1.00")), (5, 1, Decimal("2.00")), (20, 1, Decimal("3.00"))]
    assert totals() == first
    # The stream stops here and goes on with its stored state and watermark.
    arrivals(spark, rows, GL_DDL, f"{scratch}/in", [[3, 4, 5, 6]], first=2)
    later = [*first[:2], (14, 1, Decimal("7.00")), (20, 2, Decimal("3.00"))]
    assert totals() == later
    # A restart with no new files changes nothing.
    assert totals() == later
    assert state_partitions(spark, f"{scratch}/ck") == STATE_PARTITIONS
    # Days that no line can change any more were written, each once.
    assert sorted(r.posting_date.day for r in spark.read.parquet(f"{scratch}/final").collect()) == [1, 5]


def state_partitions(spark, folder):
    """Partitions of the keyed state below a checkpoint."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/state/0")
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sum(entry.getPath().getName().isdigit() for entry in listed)


def test_bank_transactions_pass_once_with_few_state_files(spark, scratch):
    # The feed lines are made up for this test.
    line = lambda file, no, txn, memo, batch: (file, no, json.dumps({"txn_id": txn, "memo": memo}), None, batch)
    rows = [line("b", 1, "t1", "second file", 1), line("a", 2, "t1", "later line", 1), line("a", 1, "t1", "first", 1),
            line("a", 3, "t2", "only", 1), line("a", 4, None, "no id", 1), ("a", 5, "{broken", None, 1),
            line("a", 0, "t1", "repeat", 2), line("a", 1, "t3", "new", 2), line("a", 1, "t2", "late repeat", 3)]
    run = lambda: sorted((r.txn_id, r.memo, r.first_batch) for r in stream_bank_dedupe(
        spark, landing, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck").collect())
    landing = arrivals(spark, rows, LINE_DDL, f"{scratch}/in", [range(6), [6, 7]])
    want = [("t1", "first", 1), ("t2", "only", 1), ("t3", "new", 2)]
    assert run() == want
    arrivals(spark, rows, LINE_DDL, f"{scratch}/in", [[8]], first=2)
    assert run() == want
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    # However the session shuffles, a micro-batch writes the state of a few partitions only.
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert state_partitions(spark, f"{scratch}/ck/transactions") == STATE_PARTITIONS


def _event(run, source, status, end_minute, start_minute=0):
    t0 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    end = None if end_minute is None else t0 + dt.timedelta(minutes=end_minute)
    return (run, source, "bronze", status, 5 if status == "success" else None, t0 + dt.timedelta(minutes=start_minute),
            end, "IOError: boom" if status == "failed" else None, "app", None)


def test_failure_alerts_count_distinct_runs_per_clock_hour(spark, scratch):
    rows = [_event("r1", "s1", "failed", 10), _event("r1", "s1", "failed", 10),   # a repeat counts once
            _event("r2", "s1", "failed", 55),                                      # same hour: alert
            _event("r3", "s1", "failed", 65),                                      # next hour alone
            _event("r4", "s2", "failed", 5), _event("r5", "s2", "success", 6)]
    landing = arrivals(spark, rows, EVENT_DDL, f"{scratch}/in", [[2, 0], [1, 3], [4, 5]])
    got = [(r.source_id, r.window_start.hour, r.window_end.hour, r.failures)
           for r in stream_failure_alerts(spark, landing, f"{scratch}/alerts", f"{scratch}/ck").collect()]
    assert got == [("s1", 10, 11, 2)]


def test_run_state_from_events_in_any_order(spark, scratch):
    rows = [_event("r1", "s1", "success", 30), _event("r1", "s1", "running", None),
            _event("r2", "s1", "running", None),
            _event("r3", "s2", "success", 20), _event("r3", "s2", "failed", 20)]   # tie: failed wins
    landing = arrivals(spark, rows, EVENT_DDL, f"{scratch}/in", [[0], [1, 2], [3], [4]])
    got = {r.run_id: (r.status, r.duration_seconds)
           for r in stream_run_status(spark, landing, f"{scratch}/state", f"{scratch}/ck").collect()}
    assert got == {"r1": ("success", 1800.0), "r2": ("running", None), "r3": ("failed", 1200.0)}
