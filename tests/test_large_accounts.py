"""Accounts that are split into chunks get the balances and runs of undivided ones."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from quarry.operators.ledger import balances
from quarry.plans import ledger


@pytest.mark.parametrize("deposits", [0.3, 0.5, 0.7])
def test_split_accounts_match_a_plain_walk(spark, deposits):
    draw = random.Random(int(deposits * 10))
    rows = [(i, draw.choice([1, 1, 1, 2, 3 + i % 50]), "deposit" if draw.random() < deposits else "withdraw",
             draw.choice([None, -5, 0, *range(1, 60)])) for i in range(3000)]
    expected, held = {}, {}
    for entry, account, kind, amount in rows:
        balance = held.get(account, 0)
        change = 0 if amount is None or amount <= 0 else amount if kind == "deposit" else -amount
        accepted = bool(change) and balance + change >= 0
        held[account] = balance + change * accepted
        expected[entry] = (account, accepted, held[account])
    entries = spark.createDataFrame(rows + rows[::7], "entry_id long, account long, kind string, amount long")
    for width in (1, 16, 10_000):
        got = balances(entries, large=100, width=width).collect()
        assert len(got) == len(rows)
        assert {r.entry_id: (r.account, r.accepted, r.balance) for r in got} == expected


@pytest.fixture(scope="module")
def kinds(spark, tmp_path_factory):
    """A ledger with copies, null kinds and a null account, and the runs of every account in it."""
    draw = random.Random(3)
    rows = [(i, draw.choice([1, 1, 1, 2, 3 + i % 50]), draw.choice(["deposit", "deposit", " deposit", None])) for i in range(2000)]
    base = str(tmp_path_factory.mktemp("kinds"))
    (spark.createDataFrame(rows + rows[::7] + [(2000, None, "deposit")], "entry_id long, account long, kind string")
     .selectExpr("*", "1L AS amount", "timestamp'2020-01-01' AS posted_at", "'' AS memo").write.parquet(f"{base}/ledger.parquet"))
    runs = {}
    for account in {row[1] for row in rows}:
        own = groupby((row for row in rows if row[1] == account), key=lambda row: row[2])
        runs[account] = [(kind, [row[0] for row in run]) for kind, run in own]
    return base, runs


@pytest.mark.parametrize("width", [1, 16, 300, 10_000])
def test_run_lengths_of_small_and_large_accounts(spark, kinds, monkeypatch, width):
    base, runs = kinds
    monkeypatch.setattr(ledger, "_id_width", lambda *_: width)
    got = [tuple(row) for row in ledger.kind_run_lengths(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(account, no, kind, len(run)) for account, own in runs.items() for no, (kind, run) in enumerate(own, 1)}


@pytest.mark.parametrize("width", [1, 16, 300, 10_000])
def test_runs_of_small_and_large_accounts(spark, kinds, monkeypatch, width):
    base, runs = kinds
    monkeypatch.setattr(ledger, "_id_width", lambda *_: width)
    got = sorted(tuple(row) for row in ledger.kind_runs(spark, base).collect())
    assert got == sorted((entry, account, no) for account, own in runs.items() for no, (_, run) in enumerate(own, 1) for entry in run)


@pytest.mark.parametrize("job", [ledger.kind_runs, ledger.kind_run_lengths])
def test_entries_of_small_accounts_are_shuffled_once_by_id_and_once_by_account(spark, kinds, monkeypatch, job):
    monkeypatch.setattr(ledger, "_id_width", lambda *_: 10_000)
    runs = job(spark, kinds[0])
    runs.collect()
    plan = runs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line.split("hashpartitioning(")[1].split("#")[0] for line in plan.split("\n") if "- Exchange hashpartitioning" in line]
    assert sorted(dealt) == ["account", "entry_id"]
