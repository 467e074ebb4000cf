"""Streams fed one file per trigger, stopped and restarted from their checkpoint,
must end where the batch jobs end. The ledger, lines and posts are made up for
the test, with copies redelivered in later files."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from quarry.operators.ledger import balances
from quarry.plans import posts as posts_plan
from quarry.sources.tables import SCHEMAS
from quarry.streaming import balances as stream_bal
from quarry.streaming import length_budget, word_count
from tests.conftest import assert_bags_equal

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _write_files(spark, folder, chunks, schema, start=0):
    """One parquet file per chunk, directly in the source folder, named in arrival order."""
    for i, rows in enumerate(chunks, start):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), os.path.join(folder, f"part-{i:03d}.parquet"))


def _ledger_chunks():
    kinds = ["deposit", "withdraw", " Withdraw ", "DEPOSIT", "adjust", None]
    rows = []
    for i in range(1, 121):
        account = 1 if i % 3 else (2 + i % 4)  # account 1 is a hot account
        amount = None if i % 17 == 0 else (i * 7) % 90 - 5
        rows.append((i, account, kinds[i % len(kinds)], amount, T0 + dt.timedelta(seconds=i), None))
    chunks = [rows[:40], rows[40:80], rows[80:]]
    chunks[1] = chunks[1] + rows[30:35]   # redelivered copies
    chunks[2] = chunks[2] + rows[75:78]
    return chunks


def test_balances_restart(spark):
    folder = tempfile.mkdtemp(prefix="quarry-ledger-src-")
    work = tempfile.mkdtemp(prefix="quarry-ledger-out-")
    chunks = _ledger_chunks()
    schema = SCHEMAS["ledger"]
    _write_files(spark, folder, chunks[:2], schema)
    stream_bal.run_balances(spark, folder, f"{work}/table", f"{work}/ck", files_per_trigger=1)
    _write_files(spark, folder, chunks[2:], schema, start=2)
    stream_bal.run_balances(spark, folder, f"{work}/table", f"{work}/ck", files_per_trigger=1)
    got = stream_bal.read_balances(spark, f"{work}/table")

    allrows = spark.createDataFrame([r for c in chunks for r in c], schema)
    walked = balances(allrows.select("entry_id", "account", "kind", "amount"))
    expected = walked.groupBy("account").agg(
        F.max_by("balance", "entry_id").alias("balance"), F.max("entry_id").alias("last_entry_id"),
        F.sum(F.col("accepted").cast("long")).alias("accepted"),
        F.sum((~F.col("accepted")).cast("long")).alias("refused"))
    assert_bags_equal(got.collect(), expected.select(*got.columns).collect())


def test_late_entries_count_after_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="quarry-late-src-")
    work = tempfile.mkdtemp(prefix="quarry-late-out-")
    entry = lambda i, kind, amount: (i, 1, kind, amount, T0, None)
    _write_files(spark, folder, [[entry(1, "deposit", 100), entry(3, "withdraw", 130)]], SCHEMAS["ledger"])
    stream_bal.run_balances(spark, folder, f"{work}/table", f"{work}/ck")
    assert [tuple(r) for r in stream_bal.read_balances(spark, f"{work}/table").collect()] == [(1, 100, 3, 1, 1)]
    _write_files(spark, folder, [[entry(2, "deposit", 50), entry(1, "deposit", 100)]], SCHEMAS["ledger"], start=1)
    stream_bal.run_balances(spark, folder, f"{work}/table", f"{work}/ck")
    assert [tuple(r) for r in stream_bal.read_balances(spark, f"{work}/table").collect()] == [(1, 20, 3, 3, 0)]


def _plain_balances(rows):
    """Balances after all rows, one entry at a time."""
    state = {}
    for entry, account, kind, amount, *_ in sorted(set(rows), key=lambda row: row[0]):
        balance, _, accepted, refused = state.get(account, (0, 0, 0, 0))
        kind = (kind or "").strip().lower()
        ok = (amount or 0) > 0 and (kind == "deposit" or kind == "withdraw" and amount <= balance)
        balance += (amount if kind == "deposit" else -amount) if ok else 0
        state[account] = (balance, entry, accepted + ok, refused + (not ok))
    return state


@pytest.mark.parametrize("mark_ids", [10, 1_000_000])
def test_tables_are_current_after_every_batch(spark, mark_ids):
    """Entries made up for the test arrive in disorder, some of them again; every batch is a run of its own."""
    rng = random.Random(mark_ids)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["deposit", "withdraw", "adjust"]), rng.randint(-3, 60), T0, None) for i in range(1, 121)]
    order = sorted(rows, key=lambda row: row[0] + rng.choice([0, 0, 0, 45]))
    folder, work = tempfile.mkdtemp(prefix="quarry-order-src-"), tempfile.mkdtemp(prefix="quarry-order-out-")
    accounts = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None), (9, 30)], "account long, group_id long")
    arrived = []
    for batch in range(5):
        chunk = order[batch * 24:batch * 24 + 24] + rng.sample(arrived, min(len(arrived), 5))
        arrived += chunk
        _write_files(spark, folder, [chunk], SCHEMAS["ledger"], start=batch)
        stream_bal.run_balances(spark, folder, f"{work}/table", f"{work}/ck", accounts=accounts, mark_ids=mark_ids)
        plain = _plain_balances(arrived)
        got = stream_bal.read_balances(spark, f"{work}/table").collect()
        assert len(got) == len(plain) and {row[0]: tuple(row[1:]) for row in got} == plain
        balance = lambda account: plain.get(account, (0,))[0]
        assert sorted(map(tuple, stream_bal.read_totals(spark, f"{work}/table").collect())) == [
            (10, 2, balance(1) + balance(2)), (20, 1, balance(3)), (30, 1, 0)]


def test_batches_in_order_do_not_read_earlier_entries(spark, monkeypatch):
    monkeypatch.setattr(stream_bal, "_with_late_entries", None)  # the only reader of the log
    folder, work = tempfile.mkdtemp(prefix="quarry-order-src-"), tempfile.mkdtemp(prefix="quarry-order-out-")
    rows = [row for chunk in _ledger_chunks() for row in chunk]
    rows = sorted(set(rows))
    _write_files(spark, folder, [rows[:50], rows[50:]], SCHEMAS["ledger"])
    stream_bal.run_balances(spark, folder, f"{work}/table", f"{work}/ck", files_per_trigger=1)
    assert {row[0]: tuple(row[1:]) for row in stream_bal.read_balances(spark, f"{work}/table").collect()} == _plain_balances(rows)


def test_a_batch_that_runs_again_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="quarry-again-out-")
    accounts = spark.createDataFrame([(1, 10)], "account long, group_id long")
    apply = stream_bal._apply_batches(out, accounts, 1_000_000)
    entries = lambda *rows: spark.createDataFrame(rows, stream_bal.ENTRIES)
    batches = [entries((1, 1, "deposit", 50)), entries((3, 1, "withdraw", 70)), entries((2, 1, "deposit", 30))]
    totals = []
    for number, batch in enumerate(batches):
        for _ in range(2):
            apply(batch, number)
            totals.append((stream_bal.read_balances(spark, out).first()[1], stream_bal.read_totals(spark, out).first()[2]))
    assert totals == [(50, 50)] * 4 + [(10, 10)] * 2


def test_word_count_per_batch_and_restart(spark):
    folder = tempfile.mkdtemp(prefix="quarry-lines-src-")
    work = tempfile.mkdtemp(prefix="quarry-lines-out-")
    schema = SCHEMAS["text_lines"]
    first = [(1, T0, "r1", "a a A")]
    second = [(2, T0 + dt.timedelta(seconds=3), "r1", "a"), (1, T0, "r1", "a a A")]
    late = [(3, T0 + dt.timedelta(seconds=12), "r2", "b  a "), (4, T0 + dt.timedelta(seconds=1), "r2", "")]
    _write_files(spark, folder, [first, second], schema)
    prefix = f"{work}/batch"
    word_count.run(spark, folder, prefix, f"{work}/ck", files_per_trigger=1)
    per_batch = spark.read.json(word_count.batch_folder(prefix, 0)).collect()
    assert sorted((r["word"], r["count"]) for r in per_batch) == [("A", 1), ("a", 2)]
    _write_files(spark, folder, [late], schema, start=2)
    word_count.run(spark, folder, prefix, f"{work}/ck", files_per_trigger=1)
    got = {(r["window_start"], r["word"]): r["count"] for r in word_count.read_result(spark, prefix).collect()}
    w0, w1 = T0, T0 + dt.timedelta(seconds=10)
    assert got == {(w0, "a"): 3, (w0, "A"): 1, (w0, ""): 1, (w1, "b"): 1, (w1, ""): 1, (w1, "a"): 1}


def test_length_budget_restart(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="quarry-posts-src-")
    work = tempfile.mkdtemp(prefix="quarry-posts-out-")
    raw = spark.read.parquet(os.path.join(small_dir, "posts.parquet")).select(*SCHEMAS["posts"].fieldNames())
    rows = raw.collect()
    half = len(rows) // 2
    _write_files(spark, folder, [rows[:half]], SCHEMAS["posts"])
    length_budget.run(spark, folder, f"{work}/table", f"{work}/ck", files_per_trigger=1)
    _write_files(spark, folder, [rows[half:]], SCHEMAS["posts"], start=1)
    length_budget.run(spark, folder, f"{work}/table", f"{work}/ck", files_per_trigger=1)
    got = length_budget.read_result(spark, f"{work}/table")
    assert got.count() == len(rows)
    assert_bags_equal(got.collect(), posts_plan.length_budget(spark, small_dir).collect())
