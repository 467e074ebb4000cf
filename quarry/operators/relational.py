"""Generic table operations on DataFrames.

Keyed de-duplication with an explicit precedence, membership and removal by
key, set algebra on one-column tables, positional slicing of ordered
sequences, ordered concatenation, totals and quantifiers. Each is a short
composition of built-in operators; order-dependent ones take an explicit
order column instead of relying on row order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows satisfying a predicate (a null predicate drops the row)."""
    return df.where(predicate)


def map_values(df: DataFrame, **exprs: Column) -> DataFrame:
    """Element-wise transforms: replace or add the named columns."""
    return df.withColumns(exprs)


def flat_map_rows(df: DataFrame, array: Column, value: str = "value", pos: str = "inner_pos") -> DataFrame:
    """Expand each row into one row per array element, keeping the element's position."""
    return df.select("*", F.posexplode(array).alias(pos, value))


def distinct_by_key(df: DataFrame, keys: list[str], precedence: list[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``precedence``.

    Chosen with a min over a struct, an aggregate that combines map-side, so
    a key repeated a huge number of times never gathers in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order = [p.alias(f"_q_p{i}") for i, p in enumerate(precedence)]
    best = F.min(F.struct(*order, *[F.col(c) for c in others])).alias("_q_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_q_best.{c}").alias(c) for c in others])


def union_by_key(frames: list[DataFrame], keys: list[str], seq: str) -> DataFrame:
    """N-way keyed union where a later input wins; inside one input the smallest ``seq`` wins."""
    tagged = [f.withColumn("_q_input", F.lit(i)) for i, f in enumerate(frames)]
    allrows = reduce(lambda a, b: a.unionByName(b), tagged)
    return distinct_by_key(allrows, keys, [-F.col("_q_input"), F.col(seq)]).drop("_q_input")


def contains_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose key is present in ``keys`` (semi join)."""
    return df.join(keys, on, "left_semi")


def remove_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose key is absent from ``keys`` (anti join)."""
    return df.join(keys, on, "left_anti")


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def set_image(df: DataFrame, f: Column, name: str = "value") -> DataFrame:
    """Distinct values of ``f`` over the rows."""
    return df.select(f.alias(name)).distinct()


def concat_ordered(frames: list[DataFrame], order: str, pos: str = "pos") -> DataFrame:
    """Append sequences in list order, each in ``order``, keeping duplicates; ``pos`` runs 0..n-1."""
    tagged = [f.withColumn("_q_input", F.lit(i)) for i, f in enumerate(frames)]
    allrows = reduce(lambda a, b: a.unionByName(b), tagged)
    ranked = global_row_number(allrows, [F.col("_q_input"), F.col(order)], name=pos, start=0)
    return ranked.drop("_q_input")


def slice_by_position(df: DataFrame, keys: list[str], order: str, start: int, count: int,
                      pos: str = "pos") -> DataFrame:
    """Rows at 0-based positions ``start`` .. ``start + count - 1`` of each key's sequence."""
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = df.withColumn(pos, F.row_number().over(w) - 1)
    return ranked.where((F.col(pos) >= start) & (F.col(pos) < start + count))


def drop_by_position(df: DataFrame, keys: list[str], order: str, which: str | int) -> DataFrame:
    """Every row except the first (``'first'``), the last (``'last'``) or the n-th (0-based) of each key."""
    if which == "last":
        last = df.groupBy(*keys).agg(F.max(order).alias("_q_edge"))
        return df.join(last, keys).where(F.col(order) != F.col("_q_edge")).drop("_q_edge")
    if which == "first":
        first = df.groupBy(*keys).agg(F.min(order).alias("_q_edge"))
        return df.join(first, keys).where(F.col(order) != F.col("_q_edge")).drop("_q_edge")
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_q_pos", F.row_number().over(w) - 1).where(F.col("_q_pos") != int(which)).drop("_q_pos")


def smallest_k(frames: list[DataFrame], value: str, k: int) -> DataFrame:
    """The k smallest values of the merged inputs, duplicates kept (each task keeps its own k)."""
    merged = reduce(lambda a, b: a.unionByName(b), [f.select(value) for f in frames])
    return merged.orderBy(value).limit(k)


def column_totals(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Sum (0 when empty), maximum, minimum (null when empty) and count of a column per key."""
    aggs = [F.coalesce(F.sum(value), F.lit(0)).alias("total"), F.max(value).alias("largest"),
            F.min(value).alias("smallest"), F.count(value).alias("entries")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def quantify(df: DataFrame, keys: list[str], predicate: Column) -> DataFrame:
    """Whether all rows and whether any row satisfy the predicate; an empty group gives true and false."""
    aggs = [F.coalesce(F.bool_and(predicate), F.lit(True)).alias("all"),
            F.coalesce(F.bool_or(predicate), F.lit(False)).alias("any")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def zip_shorter(a: Column, b: Column) -> Column:
    """Pairs of two arrays up to the shorter length (``arrays_zip`` alone pads with nulls)."""
    n = F.least(F.size(a), F.size(b))
    return F.arrays_zip(F.slice(a, 1, n), F.slice(b, 1, n))


def unzip(pairs: Column, fields: list[str]) -> list[Column]:
    """Parallel arrays of the named fields of an array of structs."""
    def field(name: str):
        return lambda p: p[name]
    return [F.transform(pairs, field(f)) for f in fields]


def flatten_nested(array: Column, depth: int = 1) -> Column:
    """Flatten ``depth`` levels of nesting of an array of arrays."""
    for _ in range(depth):
        array = F.flatten(array)
    return array
