"""Order-dependent computations over keyed sequences, split into chunks.

A window ``partitionBy(key).orderBy(pos)`` puts a whole key into one task, and
without a key the whole table. Here each key's sequence is cut into chunks of
``width`` consecutive order values; the scan runs per (key, chunk) in
parallel, a small table of chunk totals is scanned per key, and the carry of
all earlier chunks is joined back. A key holding a third of all rows is then
spread over many tasks, and the chunk table has at most one row per
(key, chunk).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_q_chunk"

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def chunk_width(df: DataFrame, order_col: str, target_chunks: int | None = None, minimum: int = 1024,
                maximum: int = 1_000_000) -> int:
    """A chunk width giving about ``target_chunks`` chunks over the order column's range.

    Order values are unique within a key, so a chunk of width w holds at most
    w rows of any key: ``maximum`` bounds every window partition however hot
    a key is. Reads only the minimum and maximum of one column.
    """
    if target_chunks is None:
        target_chunks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if row["lo"] is None:
        return minimum
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(minimum, min(maximum, int(math.ceil(span / max(1, target_chunks)))))


def _with_chunk(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn(_CHUNK, F.floor(F.col(order_col) / F.lit(width)).cast("long"))


def running(df: DataFrame, keys: list[str], order_col: str, value: Column | None, out: str,
            how: str = "sum", width: int | None = None, seed: Column | None = None) -> DataFrame:
    """Inclusive running aggregate per key in order of ``order_col``.

    ``how`` is ``sum``, ``max``, ``min`` or ``count`` (``value`` ignored: the
    1-based position). Nulls in ``value`` are skipped as Spark aggregates skip
    them. ``seed`` (for max/min) is folded in front of every sequence. The
    order column must be integral and unique within a key.
    """
    if width is None:
        width = chunk_width(df, order_col)
    if how == "count":
        how, value = "sum", F.lit(1).cast("long")
    agg = _AGGS[how]
    part = keys + [_CHUNK]
    data = _with_chunk(df, order_col, width).withColumn("_q_v", value)
    w_local = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = data.withColumn("_q_local", agg("_q_v").over(w_local))
    totals = data.groupBy(*part).agg(agg("_q_v").alias("_q_tot"))
    w_prev = (Window.partitionBy(*keys) if keys else Window).orderBy(_CHUNK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, agg("_q_tot").over(w_prev).alias("_q_carry"))
    joined = local.join(carry, part)
    if how == "sum":
        combined = F.coalesce(F.col("_q_carry"), F.lit(0)) + F.coalesce(F.col("_q_local"), F.lit(0))
        if seed is not None:
            combined = combined + seed
    else:
        pick = F.greatest if how == "max" else F.least
        parts = [F.col("_q_carry"), F.col("_q_local")] + ([seed] if seed is not None else [])
        combined = pick(*parts)
    return joined.withColumn(out, combined).drop(_CHUNK, "_q_v", "_q_local", "_q_carry")


def run_numbers(df: DataFrame, keys: list[str], order_col: str, value_col: str, out: str,
                width: int | None = None, whole: bool = False) -> DataFrame:
    """Number the runs of equal consecutive values per key from 1 (nulls equal).

    Inside a chunk a row starts a run when its value differs from the previous
    row's; whether a chunk's first row starts a run depends on the last value
    of the previous chunk, read from the chunk table. With ``whole`` no key is
    cut and there is no chunk table; use it only where every key's rows fit
    into one window. Rows with a null key or order value drop out.
    """
    if whole:
        part, data = keys, df
    else:
        part = keys + [_CHUNK]
        data = _with_chunk(df, order_col, width or chunk_width(df, order_col))
    # said here and not left to the join below, so that the rows and the chunk table share one shuffle
    for name in [*part, order_col]:
        data = data.where(F.col(name).isNotNull())
    w = Window.partitionBy(*part).orderBy(order_col)
    prev = F.lag(F.col(value_col)).over(w)
    first = F.row_number().over(w) == 1
    changed = F.when(first, 0).when(F.col(value_col).eqNullSafe(prev), 0).otherwise(1)
    local = data.withColumn("_q_chg", changed)
    local = local.withColumn("_q_local", F.sum("_q_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if whole:
        return local.withColumn(out, F.col("_q_local") + 1).drop("_q_chg", "_q_local")
    chunks = local.groupBy(*part).agg(
        F.min(F.struct(F.col(order_col), F.col(value_col).alias("v")))["v"].alias("_q_first"),
        F.max(F.struct(F.col(order_col), F.col(value_col).alias("v")))["v"].alias("_q_last"),
        F.sum("_q_chg").alias("_q_inner"))
    wc = (Window.partitionBy(*keys) if keys else Window).orderBy(_CHUNK)
    boundary = F.when(F.row_number().over(wc) == 1, 1) \
        .when(F.col("_q_first").eqNullSafe(F.lag("_q_last").over(wc)), 0).otherwise(1)
    chunks = chunks.withColumn("_q_bound", boundary)
    chunks = chunks.withColumn(
        "_q_carry",
        F.coalesce(F.sum(F.col("_q_bound") + F.col("_q_inner")).over(wc.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # the rows already lie sorted by chunk: a merge join moves only the chunk table and broadcasts neither side
    joined = local.join(chunks.select(*part, "_q_bound", "_q_carry").hint("merge"), part)
    return (joined.withColumn(out, (F.col("_q_carry") + F.col("_q_bound") + F.col("_q_local")).cast("long"))
            .drop(_CHUNK, "_q_chg", "_q_local", "_q_bound", "_q_carry"))


def take_while(df: DataFrame, keys: list[str], order_col: str, ok: Column) -> DataFrame:
    """Rows before the first row of each key that fails ``ok`` (a null counts as a failure).

    The first failing position per key is an aggregate, so no key is sorted
    in one task.
    """
    fails = df.where(~F.coalesce(ok, F.lit(False))).groupBy(*keys).agg(F.min(order_col).alias("_q_stop"))
    return (df.join(fails, keys, "left")
            .where(F.col("_q_stop").isNull() | (F.col(order_col) < F.col("_q_stop")))
            .drop("_q_stop"))


def drop_last(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Every row except the one with the greatest order value of its key."""
    last = df.groupBy(*keys).agg(F.max(order_col).alias("_q_last"))
    return df.join(last, keys).where(F.col(order_col) < F.col("_q_last")).drop("_q_last")


def zip_by_position(left: DataFrame, right: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """Pair the i-th row of each side per key (both carry a 1-based ``rank``);
    ranks present on one side only give no row."""
    return left.join(right, keys + [rank])


def linear_fold(df: DataFrame, keys: list[str], order_col: str, value_col: str, decay: float, gain: float,
                seed: float = 0.0, out: str = "folded", count: str = "n", width: int | None = None) -> DataFrame:
    """Fold ``s = decay * s + gain * v`` over each key's non-null values in order.

    The fold is linear, so after n values
    ``s = decay**n * seed + sum(gain * v_i * decay**(n - 1 - i))``: a value's
    weight needs only its position among the key's values, which the chunked
    running count supplies, and the rest is a plain aggregate.
    """
    vals = df.where(F.col(value_col).isNotNull())
    ranked = running(vals, keys, order_col, None, "_q_i", how="count", width=width)
    n = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
    weighted = ranked.join(n, keys).select(
        *keys, F.col(count),
        (F.lit(gain) * F.col(value_col) * F.pow(F.lit(decay), F.col(count) - F.col("_q_i"))).alias("_q_term"))
    return (weighted.groupBy(*keys).agg(F.sum("_q_term").alias("_q_sum"), F.first(count).alias(count))
            .select(*keys, (F.lit(seed) * F.pow(F.lit(decay), F.col(count)) + F.col("_q_sum")).alias(out),
                    F.col(count).cast("long").alias(count)))
