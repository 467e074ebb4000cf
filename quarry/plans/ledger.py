"""Account ledger: balances, running totals, per-account statistics and runs.

Entries may be delivered twice (same entry id, identical row); every job
keeps one row per entry id. Per-account aggregates use partial aggregation,
so the house account that holds a large share of all rows is combined
map-side. Order-dependent results (running totals, runs, positions) use the
chunked scans of :mod:`quarry.operators.scans`, which split every account's
sequence into entry-id ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ledger import balances, normalized_kind
from quarry.operators.ordering import top_k_per_group
from quarry.operators.relational import column_totals
from quarry.operators.scans import chunk_width, run_numbers, running
from quarry.sources.tables import read_table


def unique_entries(ledger: DataFrame) -> DataFrame:
    """One row per entry id. Copies of an entry are identical rows, so a
    distinct over the projected columns removes them with a hash aggregation."""
    return ledger.distinct()


def signed_amount(kind_col: str = "kind", amount_col: str = "amount"):
    k = normalized_kind(F.col(kind_col))
    return (F.when(F.col(amount_col).isNull(), F.lit(0))
            .when(k == "deposit", F.col(amount_col))
            .when(k == "withdraw", -F.col(amount_col))
            .otherwise(F.lit(0))).cast("long")


def _entries(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return unique_entries(read_table(spark, base, "ledger").select("entry_id", *cols))


def _id_width(spark: SparkSession, base: str) -> int:
    """Chunk width for scans in entry order, from the plain table: copies change neither end of its ids."""
    return chunk_width(read_table(spark, base, "ledger"), "entry_id")


def _by_size(spark: SparkSession, base: str, entries: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """The entries of accounts with at most ``width`` rows, and those of larger accounts.

    Rows are counted in the plain table: copies only make an account look larger. There is at
    most one large account in ``width`` rows, so their list is broadcast.
    """
    rows = read_table(spark, base, "ledger").groupBy("account").count()
    large = F.broadcast(rows.where(F.col("count") > width).select("account"))
    return entries.join(large, "account", "left_anti"), entries.join(large, "account", "left_semi")


def ledger_balances(spark: SparkSession, base: str) -> DataFrame:
    return balances(read_table(spark, base, "ledger").select("entry_id", "account", "kind", "amount"))


def ledger_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Inclusive running net flow over all entries in entry-id order."""
    e = _entries(spark, base, "kind", "amount").select("entry_id", signed_amount().alias("signed"))
    return running(e, [], "entry_id", F.col("signed"), "running", how="sum", width=_id_width(spark, base)).select("entry_id", "running")


def account_amount_stats(spark: SparkSession, base: str) -> DataFrame:
    e = _entries(spark, base, "account", "amount")
    return column_totals(e, ["account"], "amount").withColumn("total", F.col("total").cast("long"))


def account_flags(spark: SparkSession, base: str) -> DataFrame:
    e = _entries(spark, base, "account", "amount")
    return e.groupBy("account").agg(
        F.coalesce(F.bool_and(F.when(F.col("amount").isNotNull(), F.col("amount") > 0)), F.lit(True))
        .alias("all_positive"),
        F.coalesce(F.bool_or(F.when(F.col("amount").isNotNull(), F.col("amount") < 0)), F.lit(False))
        .alias("any_negative"))


def sparse_add(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add two sparse vectors by index; a missing entry counts 0 and zero sums stay.

    Written as a union followed by one aggregation, which is a full outer join
    with coalesced addition but needs a single shuffle with map-side combining.
    """
    return (left.select(*keys, F.col(value)).unionByName(right.select(*keys, F.col(value)))
            .groupBy(*keys).agg(F.sum(value).alias(value)))


def net_by_day(spark: SparkSession, base: str) -> DataFrame:
    # filtering before de-duplication is exact (copies are identical) and reaches the scan
    e = unique_entries(read_table(spark, base, "ledger").where(F.col("amount").isNotNull())
                       .select("entry_id", "account", "kind", "amount", "posted_at"))
    k = normalized_kind(F.col("kind"))
    # calendar day in UTC, independent of the session time zone
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("posted_at")) / F.lit(86_400_000_000)).cast("int"))
    daily = e.select("account", day.alias("day"), k.alias("k"), "amount")
    deposits = (daily.where(F.col("k") == "deposit").groupBy("account", "day")
                .agg(F.sum("amount").alias("net")))
    withdrawals = (daily.where(F.col("k") == "withdraw").groupBy("account", "day")
                   .agg((-F.sum("amount")).alias("net")))
    return sparse_add(deposits, withdrawals, ["account", "day"], "net").select(
        "account", "day", F.col("net").cast("long").alias("net"))


def kind_runs(spark: SparkSession, base: str) -> DataFrame:
    e = _entries(spark, base, "account", "kind")
    width = _id_width(spark, base)
    small, large = _by_size(spark, base, e, width)
    runs = (run_numbers(small, ["account"], "entry_id", "kind", "run_no", width=width, whole=True)
            .unionByName(run_numbers(large, ["account"], "entry_id", "kind", "run_no", width=width)))
    return runs.select("entry_id", "account", "run_no")


def kind_run_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Kind and length of every run. A small account lies in one partition, where its runs are numbered and counted."""
    e = _entries(spark, base, "account", "kind")
    width = _id_width(spark, base)
    small, large = _by_size(spark, base, e, width)

    def lengths(entries: DataFrame, whole: bool) -> DataFrame:
        runs = run_numbers(entries, ["account"], "entry_id", "kind", "run_no", width=width, whole=whole)
        return runs.groupBy("account", "run_no").agg(F.min("kind").alias("kind"),
                                                     F.count(F.lit(1)).alias("length"))

    return lengths(small, whole=True).unionByName(lengths(large, whole=False))


def first_entries(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    e = _entries(spark, base, "account", "kind", "amount")
    top = top_k_per_group(e, ["account"], [F.col("entry_id")], n, rank="_rank")
    return top.select("account", (F.col("_rank") - 1).cast("int").alias("pos"), "entry_id", "kind", "amount")


def deposit_withdraw_pairs(spark: SparkSession, base: str) -> DataFrame:
    e = _entries(spark, base, "account", "kind").withColumn("k", normalized_kind(F.col("kind")))
    e = e.where(F.col("k").isin("deposit", "withdraw"))
    ranked = running(e, ["account", "k"], "entry_id", None, "rank", how="count", width=_id_width(spark, base))
    dep = ranked.where(F.col("k") == "deposit").select("account", "rank", F.col("entry_id").alias("deposit_id"))
    wd = ranked.where(F.col("k") == "withdraw").select("account", "rank", F.col("entry_id").alias("withdraw_id"))
    return dep.join(wd, ["account", "rank"]).select("account", F.col("rank").cast("long").alias("rank"),
                                                    "deposit_id", "withdraw_id")


# DuckDB statements over a view named ledger.
_E = "(SELECT DISTINCT ON (entry_id) * FROM ledger)"
_K = "lower(trim(kind, ' \t\n\r'))"
LEDGER_BALANCES_SQL = f"""
WITH RECURSIVE e AS (
  SELECT entry_id, account, {_K} AS k, amount,
         row_number() OVER (PARTITION BY account ORDER BY entry_id) AS i FROM {_E} x),
walk AS (
  SELECT entry_id, account, i,
         (k = 'deposit' AND amount > 0) AS accepted,
         CAST(CASE WHEN k = 'deposit' AND amount > 0 THEN amount ELSE 0 END AS BIGINT) AS balance
  FROM e WHERE i = 1
  UNION ALL
  SELECT e.entry_id, e.account, e.i,
         (e.amount > 0 AND (e.k = 'deposit' OR (e.k = 'withdraw' AND e.amount <= w.balance))) AS accepted,
         CAST(w.balance + CASE WHEN e.amount > 0 AND e.k = 'deposit' THEN e.amount
                               WHEN e.amount > 0 AND e.k = 'withdraw' AND e.amount <= w.balance THEN -e.amount
                               ELSE 0 END AS BIGINT)
  FROM walk w JOIN e ON e.account = w.account AND e.i = w.i + 1)
SELECT entry_id, account, coalesce(accepted, false) AS accepted, balance FROM walk
"""
LEDGER_RUNNING_TOTAL_SQL = f"""
SELECT entry_id, CAST(SUM(CASE WHEN amount IS NULL THEN 0 WHEN {_K} = 'deposit' THEN amount
                               WHEN {_K} = 'withdraw' THEN -amount ELSE 0 END)
                      OVER (ORDER BY entry_id) AS BIGINT) AS running
FROM {_E} x
"""
ACCOUNT_AMOUNT_STATS_SQL = f"""
SELECT account, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total, MAX(amount) AS largest,
       MIN(amount) AS smallest, CAST(COUNT(amount) AS BIGINT) AS entries
FROM {_E} x GROUP BY account
"""
ACCOUNT_FLAGS_SQL = f"""
SELECT account, COALESCE(bool_and(amount > 0), true) AS all_positive,
       COALESCE(bool_or(amount < 0), false) AS any_negative
FROM {_E} x GROUP BY account
"""
NET_BY_DAY_SQL = f"""
SELECT account, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(SUM(CASE WHEN {_K} = 'deposit' THEN amount ELSE -amount END) AS BIGINT) AS net
FROM {_E} x WHERE amount IS NOT NULL AND {_K} IN ('deposit', 'withdraw')
GROUP BY 1, 2
"""
KIND_RUNS_SQL = f"""
SELECT entry_id, account,
       SUM(chg) OVER (PARTITION BY account ORDER BY entry_id) AS run_no
FROM (SELECT entry_id, account,
             CASE WHEN row_number() OVER w = 1 THEN 1
                  WHEN kind IS NOT DISTINCT FROM lag(kind) OVER w THEN 0 ELSE 1 END AS chg
      FROM {_E} x WINDOW w AS (PARTITION BY account ORDER BY entry_id)) r
"""
KIND_RUN_LENGTHS_SQL = f"""
SELECT account, run_no, MIN(kind) AS kind, CAST(COUNT(*) AS BIGINT) AS length FROM (
  SELECT entry_id, account, kind, CAST(SUM(chg) OVER (PARTITION BY account ORDER BY entry_id) AS BIGINT) AS run_no
  FROM (SELECT entry_id, account, kind,
               CASE WHEN row_number() OVER w = 1 THEN 1
                    WHEN kind IS NOT DISTINCT FROM lag(kind) OVER w THEN 0 ELSE 1 END AS chg
        FROM {_E} x WINDOW w AS (PARTITION BY account ORDER BY entry_id)) r) s
GROUP BY account, run_no
"""
FIRST_ENTRIES_SQL = f"""
SELECT account, CAST(rn - 1 AS INTEGER) AS pos, entry_id, kind, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY entry_id) AS rn FROM {_E} x) s
WHERE rn <= 10
"""
DEPOSIT_WITHDRAW_PAIRS_SQL = f"""
WITH e AS (SELECT entry_id, account, {_K} AS k FROM {_E} x WHERE {_K} IN ('deposit', 'withdraw')),
r AS (SELECT *, row_number() OVER (PARTITION BY account, k ORDER BY entry_id) AS rank FROM e)
SELECT d.account, d.rank, d.entry_id AS deposit_id, w.entry_id AS withdraw_id
FROM r d JOIN r w ON d.account = w.account AND d.rank = w.rank AND d.k = 'deposit' AND w.k = 'withdraw'
"""
