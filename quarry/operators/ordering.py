"""Total orders, ranks and top-k without funnelling a table through one task.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into a
single task. :func:`global_row_number` instead range-partitions the table,
sorts each partition, numbers rows inside their partition and adds the row
counts of all earlier partitions, taken from a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import input_partitions

_PID = "_q_pid"
_MID = "_q_mid"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    """Explicit count, else the larger of the shuffle setting and the number of
    input splits, so partitions stay about as large as those."""
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), input_partitions(df))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """Number all rows 1..n (or ``start``..) in the given total order.

    The sorted, numbered partitions are checkpointed so that the sampled range
    boundaries and the in-partition positions are fixed once, however often the
    result is read. Ties between rows that differ are broken arbitrarily, so
    the order should be total.
    """
    n = _partitions(df, num_partitions)
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_MID, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_q_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_q_n").over(before), F.lit(0)).alias("_q_off"))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("_q_off") + local + F.lit(start))
            .drop(_PID, _MID, "_q_off"))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows in order; each task keeps only its own best ``k``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject, so the shuffle moves
    at most ``k`` rows per partition. The optional rank column numbers the at
    most ``k`` result rows.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def sort_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Total sort keeping duplicates (a range shuffle and external sort)."""
    return df.orderBy(*order)


def rows_at_ranks(df: DataFrame, order_col: str, ranks: list[int], name: str = "pos",
                  buckets: int = 1000) -> DataFrame:
    """The rows at the given 0-based ranks in ascending ``order_col`` (unique, numeric).

    Exact without sorting the table: approximate quantiles give bucket
    boundaries, a count per bucket (one row per bucket) shows which buckets
    hold the wanted ranks and at what offset, and only the rows of those
    buckets are ranked. The table is scanned three times and at most
    ``len(ranks)`` buckets are shuffled.
    """
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    wanted = sorted(set(int(r) for r in ranks if r >= 0))
    if not wanted:
        return df.limit(0).withColumn(name, F.lit(None).cast("long"))
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = df.approxQuantile(order_col, probs, 1.0 / (10 * buckets)) if probs else []
    bounds = sorted(set(b for b in quantiles if b is not None))
    if bounds:
        splits = [float("-inf")] + bounds + [float("inf")]
        keyed = df.withColumn("_q_key", F.col(order_col).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="_q_key", outputCol="_q_b").transform(keyed).drop("_q_key")
    else:
        bucketed = df.withColumn("_q_b", F.lit(0.0))
    counts = sorted((int(r["_q_b"]), int(r["n"])) for r in
                    bucketed.groupBy("_q_b").agg(F.count(F.lit(1)).alias("n")).collect())
    targets, start, i = [], 0, 0
    for b, n in counts:
        while i < len(wanted) and wanted[i] < start + n:
            targets.append((float(b), wanted[i] - start + 1, wanted[i]))
            i += 1
        start += n
    if not targets:
        return df.limit(0).withColumn(name, F.lit(None).cast("long"))
    chosen = spark.createDataFrame(targets, f"_q_b double, _q_r long, {name} long")
    inside = bucketed.where(F.col("_q_b").isin([t[0] for t in targets]))
    ranked = inside.withColumn("_q_r", F.row_number().over(Window.partitionBy("_q_b").orderBy(order_col)))
    return ranked.join(F.broadcast(chosen), ["_q_b", "_q_r"]).drop("_q_b", "_q_r")
