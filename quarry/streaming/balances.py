"""Account balances and group totals kept current over a ledger stream.

Two tables hold one current row per key after every batch: ``balances`` per account and, if
the stream is given the accounts, ``groups`` per consolidation group. Entries that follow an
account's last one are applied to its current balance, without a look at earlier entries.

A refused withdrawal changes what later ones may take, so an entry that arrives late can
change every later balance of its account. All entries are therefore kept in a log, and
balances in between as marks. A late entry is applied from the last mark before it on. Copies of an
entry count once, in whichever batch they arrive, and no entry is lost.

The log and the marks have a folder per batch; a replayed batch overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ledger import balances
from quarry.plans.ledger import LEDGER_BALANCES_SQL as _WALK
from quarry.session import ensure_checkpoint_dir, scratch_path
from quarry.sources.tables import SCHEMAS, read_table, stream_path
from quarry.streaming.common import run_available
from quarry.streaming.tables import CurrentTable

ENTRIES = "entry_id long, account long, kind string, amount long"
BALANCES = "account long, balance long, last_entry_id long, accepted long, refused long"
GROUPS = "group_id long, accounts long, total long"
#: An account gets a mark at the end of a batch and after every so many entry ids.
MARK_IDS = 1_000_000
#: Before all entry ids.
NEVER = -1 << 63


def balance_table(spark: SparkSession, output: str) -> CurrentTable:
    return CurrentTable(spark, f"{output}/balances", BALANCES)


def group_table(spark: SparkSession, output: str) -> CurrentTable:
    return CurrentTable(spark, f"{output}/groups", GROUPS)


def _marks(entries: DataFrame, openings: DataFrame, step: int) -> DataFrame:
    """Balances after walking ``entries`` from the accounts' ``openings``, at every mark.

    An opening takes part in the walk as a deposit of its balance.
    """
    deposits = openings.select(F.col("last_entry_id").alias("entry_id"), "account", F.lit("deposit").alias("kind"), F.col("balance").alias("amount"))
    walked = balances(entries.select("entry_id", "account", "kind", "amount").union(deposits))
    start = openings.select("account", F.col("last_entry_id").alias("since"), F.col("accepted").alias("had"), F.col("refused").alias("lacked"))
    walked = walked.join(start, "account", "left").where("since is null or entry_id > since")
    count = lambda which: F.sum(which.cast("long"))
    so_far = Window.partitionBy("account").orderBy("last_entry_id")
    return (walked.groupBy("account", F.floor(F.col("entry_id") / step).alias("chunk"))
            .agg(F.max_by("balance", "entry_id").alias("balance"), F.max("entry_id").alias("last_entry_id"), count(F.col("accepted")).alias("accepted"),
                 count(~F.col("accepted")).alias("refused"), F.first("since").alias("since"), F.first("had").alias("had"), F.first("lacked").alias("lacked"))
            .select("account", "balance", "last_entry_id", (F.sum("accepted").over(so_far) + F.coalesce("had", F.lit(0))).alias("accepted"),
                    (F.sum("refused").over(so_far) + F.coalesce("lacked", F.lit(0))).alias("refused"), "since"))


def _last_marks(marks: DataFrame, late: DataFrame) -> DataFrame:
    """Each late account's last mark before its first late entry.

    A mark no longer holds once a later batch has walked the account from a point before it.
    """
    later = Window.partitionBy("account").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
    return (marks.join(late, "account").withColumn("again", F.min(F.coalesce("since", F.lit(NEVER))).over(later))
            .where("last_entry_id < first_late and (again is null or last_entry_id <= again)")
            .groupBy("account").agg(F.max_by(F.struct("balance", "last_entry_id", "accepted", "refused"), "last_entry_id").alias("m"))
            .select("account", "m.*"))


def _with_late_entries(new: DataFrame, late: DataFrame, openings: DataFrame, log: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries to walk, and from which openings, if ``late`` entries came before their account's last one.

    Late entries that are in the log already are copies and are left out.
    """
    low, high = late.agg(F.min("entry_id"), F.max("entry_id")).first()
    copies = log.where(F.col("entry_id").between(low, high)).join(late, "entry_id", "left_semi").select("entry_id").checkpoint()
    first = late.join(copies, "entry_id", "left_anti").groupBy("account").agg(F.min("entry_id").alias("first_late")).checkpoint()
    earlier = _last_marks(marks, first).checkpoint()
    start = first.join(earlier, "account", "left").select("account", F.coalesce("last_entry_id", F.lit(NEVER)).alias("start"))
    least = start.agg(F.min("start")).first()[0]
    again = log.where(F.col("entry_id") > F.lit(least)).join(start, "account").where("entry_id > start")
    return (new.join(copies, "entry_id", "left_anti").select(*new.columns).union(again.select(*new.columns)),
            openings.join(first, "account", "left_anti").union(earlier.select(*openings.columns)))


def _apply_batches(output: str, accounts: DataFrame | None, step: int):
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = lambda name: f"{output}/{name}/batch_id={batch_id}"
        earlier = lambda name, schema: spark.read.schema(f"{schema}, batch_id long").parquet(f"{output}/{name}").where(F.col("batch_id") < batch_id)
        batch.distinct().write.mode("overwrite").parquet(folder("entries"))
        new = spark.read.schema(ENTRIES).parquet(folder("entries"))
        table = balance_table(spark, output)
        before = table.read(batch_id)
        openings = before.join(new.select("account").distinct(), "account", "left_semi")
        late = new.join(openings.select("account", "last_entry_id"), "account").where("entry_id <= last_entry_id").select("entry_id", "account")
        if not late.isEmpty():
            marks = earlier("marks", f"{BALANCES}, since long")
            new, openings = _with_late_entries(new, late, openings, earlier("entries", ENTRIES), marks)
        _marks(new, openings, step).write.mode("overwrite").parquet(folder("marks"))
        marks = spark.read.schema(BALANCES).parquet(folder("marks"))
        row = F.struct("balance", "last_entry_id", "accepted", "refused")
        changed = marks.groupBy("account").agg(F.max_by(row, "last_entry_id").alias("m")).select("account", "m.*")
        table.upsert(changed, ["account"], batch_id)
        if accounts is not None:
            _move_totals(group_table(spark, output), accounts, before, changed, batch_id)
    return apply_batch


def _move_totals(groups: CurrentTable, accounts: DataFrame, before: DataFrame, changed: DataFrame, batch_id: int) -> None:
    """Add what the balances of a group's accounts have changed by to its total.

    Groups start with a total of 0, so an account without entries counts 0.
    """
    members = accounts.where("group_id is not null").select("account", "group_id")
    moved = (changed.select("account", "balance").join(before.select("account", F.col("balance").alias("was")), "account", "left")
             .select("account", (F.col("balance") - F.coalesce("was", F.lit(0))).alias("change")))
    changes = moved.join(members, "account").groupBy("group_id").agg(F.sum("change").alias("change"))
    totals = groups.read(batch_id)
    if totals.isEmpty():
        totals = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")).withColumn("total", F.lit(0).cast("long"))
    groups.write(totals.join(changes, "group_id", "left").select(
        "group_id", "accounts", (F.col("total") + F.coalesce("change", F.lit(0))).alias("total")), batch_id)


def run_balances(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                 files_per_trigger: int | None = None, accounts: DataFrame | None = None, mark_ids: int = MARK_IDS):
    """Keep the tables under ``output`` current with the ledger files in ``source``.

    With ``accounts`` (``account`` and ``group_id``) the totals of their groups are kept too. They
    must be given from the first batch on.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(SCHEMAS["ledger"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    entries = reader.parquet(stream_path(source)).select("entry_id", "account", "kind", "amount")
    return run_available(entries.writeStream.foreachBatch(_apply_batches(output, accounts, mark_ids)), checkpoint, available_now)


def read_balances(spark: SparkSession, output: str) -> DataFrame:
    """One row per account that has had an entry."""
    return balance_table(spark, output).read()


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """One row per group with its number of accounts and total balance."""
    return group_table(spark, output).read()


def _run_job(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> str:
    out = scratch_path(spark, "balances")
    run_balances(spark, f"{base.rstrip('/')}/ledger.parquet", f"{out}/table", f"{out}/checkpoint", accounts=accounts)
    return f"{out}/table"


def stream_balances(spark: SparkSession, base: str) -> DataFrame:
    return read_balances(spark, _run_job(spark, base))


def stream_consolidated(spark: SparkSession, base: str) -> DataFrame:
    return read_totals(spark, _run_job(spark, base, read_table(spark, base, "accounts")))


# DuckDB statements over views named ledger and accounts.

STREAM_BALANCES_SQL = f"""
SELECT account, arg_max(balance, entry_id) AS balance, MAX(entry_id) AS last_entry_id,
       CAST(SUM(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       CAST(SUM(CASE WHEN accepted THEN 0 ELSE 1 END) AS BIGINT) AS refused
FROM ({_WALK}) w GROUP BY account
"""
STREAM_CONSOLIDATED_SQL = f"""
SELECT a.group_id, CAST(COUNT(*) AS BIGINT) AS accounts, CAST(COALESCE(SUM(b.balance), 0) AS BIGINT) AS total
FROM accounts a LEFT JOIN ({STREAM_BALANCES_SQL}) b ON b.account = a.account
WHERE a.group_id IS NOT NULL GROUP BY a.group_id
"""
