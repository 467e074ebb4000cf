"""Account balances with overdraft refusal.

Whether a withdrawal is accepted depends on the balance left by every earlier
entry, refusals included, so no running sum can replace the walk: each
account is processed in entry order. Accounts are independent, so the table is
hash-partitioned by account, externally sorted inside each partition, and
walked by ``mapInPandas`` over Arrow batches with the current account's
balance carried from one batch to the next. No account is ever held in memory
whole; the sort spills to disk.

Very large accounts are cut into chunks of entry ids first. Running sums over the chunks
give a lower bound of the balance at each chunk's start; where it covers the chunk's
deepest fall, nothing in the chunk is refused and the walk passes it in one step. Only
the other chunks are walked entry by entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import input_partitions
from quarry.worker import ship_module

ship_module(__name__)

#: Accounts with more entries than this are split into chunks of so many entry ids.
LARGE_ACCOUNT = CHUNK_IDS = 1_000_000

# Entry codes computed in the JVM before the walk.
REFUSE, DEPOSIT, WITHDRAW = 0, 1, 2


def normalized_kind(kind: Column) -> Column:
    """Kind with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(kind, r"^\s+|\s+$", ""))


def entry_code(kind: Column, amount: Column) -> Column:
    """DEPOSIT or WITHDRAW for entries that may be accepted, REFUSE for the rest."""
    k = normalized_kind(kind)
    valid = amount.isNotNull() & (amount > 0)
    return (F.when(valid & (k == "deposit"), DEPOSIT)
            .when(valid & (k == "withdraw"), WITHDRAW)
            .otherwise(REFUSE)).cast("int")


def walk(codes, amounts, balance: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Apply one account's entries in order from ``balance``.

    Returns (accepted flags, balance after each entry, final balance). A plain
    loop over Python lists (about half a microsecond per entry) is as fast
    here as vectorized searches, because refusals can be frequent.
    """
    b = int(balance)
    acc, after = [], []
    for c, a in zip(np.asarray(codes).tolist(), np.asarray(amounts).tolist()):
        if c == DEPOSIT:
            b += a
            acc.append(True)
        elif c == WITHDRAW and a <= b:
            b -= a
            acc.append(True)
        else:
            acc.append(False)
        after.append(b)
    return np.array(acc, dtype=bool), np.array(after, dtype=np.int64), b


def _walk_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, balance = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        accounts = pdf["account"].to_numpy()
        codes = pdf["code"].to_numpy()
        amounts = pdf["amt"].to_numpy()
        accepted = np.zeros(len(pdf), dtype=bool)
        after = np.empty(len(pdf), dtype=np.int64)
        # boundaries of account runs inside this (sorted) batch
        starts = np.flatnonzero(np.r_[True, accounts[1:] != accounts[:-1]])
        ends = np.r_[starts[1:], len(pdf)]
        for s, e in zip(starts, ends):
            if accounts[s] != current:
                current, balance = accounts[s], 0
            acc, aft, balance = walk(codes[s:e], amounts[s:e], balance)
            accepted[s:e] = acc
            after[s:e] = aft
        yield pdf.drop(columns="code").assign(accepted=accepted, balance=after)


def _walk_whole(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Balances of accounts that are each walked from their first entry to their last."""
    prepared = (entries.repartition(num_partitions, "account").dropDuplicates(["account", "entry_id"])
                .sortWithinPartitions("account", "entry_id").select("entry_id", "account", "code", "amt"))
    return prepared.mapInPandas(
        _walk_partition, "entry_id long, account long, amt long, accepted boolean, balance long").drop("amt")


def _walk_large(entries: DataFrame, width: int) -> DataFrame:
    """Balances of accounts that are split into chunks of ``width`` entry ids.

    A balance that drops to 0 instead of refusing a withdrawal is never above the true
    one. It follows from running sums and minima alone, so it serves as the lower bound.
    """
    chunk = ["account", "chunk"]
    flow = F.when(F.col("code") == DEPOSIT, F.col("amt")).when(F.col("code") == WITHDRAW, -F.col("amt")).otherwise(0)
    so_far = Window.partitionBy(*chunk).orderBy("entry_id").rowsBetween(Window.unboundedPreceding, 0)
    entries = (entries.withColumn("chunk", F.floor(F.col("entry_id") / width)).withColumn("flow", flow)
               .withColumn("inner", F.sum("flow").over(so_far)))
    earlier = Window.partitionBy("account").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (entries.groupBy(*chunk).agg(F.sum("flow").alias("net"), F.min("inner").alias("fall"))
              .withColumn("start", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
              .withColumn("lowest", F.coalesce(F.min(F.col("start") + F.col("fall")).over(earlier), F.lit(0)))
              .withColumn("passed", F.col("start") - F.least("lowest", F.lit(0)) + F.col("fall") >= 0))
    # A passed chunk takes part in the walk as one deposit of its net flow.
    steps = (entries.join(chunks.where("not passed").select(*chunk), chunk)
             .select("entry_id", *chunk, "code", "amt", F.lit(False).alias("passed"))
             .union(chunks.where("passed").select((F.col("chunk") * width).alias("entry_id"), *chunk, F.lit(DEPOSIT), "net", "passed")))
    walked = steps.repartition("account").sortWithinPartitions("account", "entry_id").mapInPandas(
        _walk_partition, "entry_id long, account long, chunk long, amt long, passed boolean, accepted boolean, balance long")
    starts = walked.where("passed").select(*chunk, (F.col("balance") - F.col("amt")).alias("start"))
    return (walked.where("not passed").select("entry_id", "account", "accepted", "balance")
            .union(entries.join(starts, chunk).select("entry_id", "account", F.col("code") != REFUSE, F.col("start") + F.col("inner"))))


def balances(entries: DataFrame, num_partitions: int | None = None, large: int = LARGE_ACCOUNT,
             width: int = CHUNK_IDS) -> DataFrame:
    """Balance after every entry: (entry_id, account, accepted, balance).

    ``entries`` has entry_id, account, kind and amount; copies of an entry
    (same entry_id) are removed inside the account partitioning, so the
    de-duplication costs no extra shuffle. Accounts of more than ``large`` rows
    are split into chunks of ``width`` entry ids.
    """
    n = num_partitions or max(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                              input_partitions(entries))
    coded = entries.select("entry_id", "account", entry_code(F.col("kind"), F.col("amount")).alias("code"),
                           F.coalesce(F.col("amount"), F.lit(0)).alias("amt"))
    split = entries.groupBy("account").count().where(F.col("count") > large).select("account")
    if split.isEmpty():
        return _walk_whole(coded, n)
    split = F.broadcast(split)  # one row for more than ``large`` entries
    return _walk_whole(coded.join(split, "account", "left_anti"), n).union(
        _walk_large(coded.join(split, "account", "left_semi").distinct(), width))
