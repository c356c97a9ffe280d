"""Streaming jobs over ledger chunks written by the test, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

from scorewright.streaming import ledger_streams as ls

SCHEMA = (
    "trans_id long, account_id long, trans_date date, type string, operation string, amount decimal(12,2), "
    "balance decimal(12,2), k_symbol string, bank string, partner_account string"
)


def _rows():
    # Made-up ledger rows: two accounts, a penalty row, overdrafts, a row posted years late
    # and exact copies delivered in later chunks.
    d = dt.date(1995, 1, 1)
    rows = []
    for i in range(1, 41):
        acct = 1 if i % 2 else 2
        day = d + dt.timedelta(days=10 * i)
        kind = "credit" if i % 3 else "withdrawal"
        bal = Decimal(1000 - 60 * i)
        k = "penalty_interest " if i % 7 == 0 else None
        rows.append((i, acct, day, kind, None, Decimal("100.00"), bal, k, None, None))
    rows.append((41, 1, d - dt.timedelta(days=2000), "withdrawal", None, Decimal("5.00"), Decimal("-1.00"), None, None, None))
    chunks = [rows[0:12], rows[12:25] + rows[5:8], rows[25:] + rows[0:2] + rows[10:12]]
    return rows, chunks


def _write_chunks(spark, chunks, source, start=0):
    for i, c in enumerate(chunks):
        spark.createDataFrame(c, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(source, f"chunk-{start + i:05d}"))


def _stream(spark, source):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(source, "chunk-*"))


def test_alerts_once_per_row_across_restart(spark):
    rows, chunks = _rows()
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, sink, ckpt = (os.path.join(run, x) for x in ("source", "alerts", "checkpoint"))
    _write_chunks(spark, chunks[:1], src)
    ls.run_until_done(ls.warning_alerts_stream(_stream(spark, src), sink, ckpt))
    _write_chunks(spark, chunks[1:], src, start=1)
    ls.run_until_done(ls.warning_alerts_stream(_stream(spark, src), sink, ckpt))
    got = sorted(r["trans_id"] for r in spark.read.parquet(sink).collect())
    want = sorted({r[0] for r in rows if (r[7] or "").strip() == "penalty_interest" or r[6] < 0})
    assert got == want


def test_statements_equal_batch_with_late_and_repeated_rows(spark):
    rows, chunks = _rows()
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ckpt = (os.path.join(run, x) for x in ("source", "table", "checkpoint"))
    _write_chunks(spark, chunks[:2], src)
    ls.run_until_done(ls.account_statements_stream(_stream(spark, src), table, ckpt))
    _write_chunks(spark, chunks[2:], src, start=2)
    ls.run_until_done(ls.account_statements_stream(_stream(spark, src), table, ckpt))
    got = {(r["account_id"], r["month"]): (r["money_in"], r["money_out"], r["closing_balance"], r["n_rows"])
           for r in ls.read_keyed_table(spark, table).collect()}
    groups = defaultdict(list)
    for r in {r[0]: r for r in rows}.values():
        groups[(r[1], r[2].replace(day=1))].append(r)
    want = {}
    for key, rs in groups.items():
        last = max(rs, key=lambda r: (r[2], r[0]))
        want[key] = (
            sum((r[5] for r in rs if r[3] == "credit"), Decimal("0")),
            sum((r[5] for r in rs if r[3] == "withdrawal"), Decimal("0")),
            last[6],
            len(rs),
        )
    assert got == want


def test_signals_equal_batch_in_any_order_across_restart(spark):
    rows, chunks = _rows()
    loans = [(1, 1, dt.date(1995, 12, 1)), (2, 2, dt.date(1996, 1, 10)), (3, 1, dt.date(1990, 1, 1))]
    static = spark.createDataFrame(loans, "loan_id long, account_id long, loan_date date")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ckpt = (os.path.join(run, x) for x in ("source", "table", "checkpoint"))
    for i, chunk in enumerate(reversed(chunks)):
        _write_chunks(spark, [chunk], src, start=i)
        ls.run_until_done(ls.distress_signals_stream(_stream(spark, src), static, table, ckpt))
    got = {r["loan_id"]: tuple(r)[1:] for r in ls.read_keyed_table(spark, table).collect()}
    want = {}
    for loan, account, day in loans:
        own = [r for r in rows if r[1] == account and day - dt.timedelta(days=365) <= r[2] < day]
        if own:
            dates = [r[2] for r in own]
            penalties = sum((r[7] or "").strip() == "penalty_interest" for r in own)
            want[loan] = (penalties, sum(r[6] < 0 for r in own), min(r[6] for r in own), min(dates), max(dates))
    assert got == want


def test_a_stream_keeps_few_state_stores_and_leaves_the_session_as_it_was(spark):
    _, chunks = _rows()
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ckpt = (os.path.join(run, x) for x in ("source", "table", "checkpoint"))
    _write_chunks(spark, chunks[:1], src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    ls.run_until_done(ls.account_statements_stream(_stream(spark, src), table, ckpt))
    stores = [d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()]
    assert len(stores) == spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
