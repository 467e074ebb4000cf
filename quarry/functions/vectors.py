"""Vector arithmetic on array columns and on lists of coordinate columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    """Squared Euclidean distance between two coordinate lists (no square root)."""
    terms = [(x - y) * (x - y) for x, y in zip(a, b)]
    return reduce(lambda l, r: l + r, terms)


def array_squared_distance(a: Column, b: Column) -> Column:
    """Squared distance between two array columns over their common length."""
    n = F.least(F.size(a), F.size(b))
    pairs = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: (x - y) * (x - y))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, v: acc + v)


def dot_product(a: Column, weights: list[float]) -> Column:
    """Dot product of an array column with a constant vector over the shorter length."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    n = F.least(F.size(a), F.lit(len(weights)))
    prods = F.zip_with(F.slice(a, 1, n), F.slice(w, 1, n), lambda x, y: x * y)
    return F.when(a.isNull(), F.lit(None).cast("double")).otherwise(
        F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v))


def euclidean_norm(a: Column) -> Column:
    """Square root of the sum of squares of an array column; 0 for an empty array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def power_sum(a: Column, p: float) -> Column:
    """Sum of |v| ** p over an array column; 0 for an empty array."""
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + F.pow(F.abs(v), F.lit(p)))


def _sq_sql(coords: list[str], centre: list[str]) -> str:
    return " + ".join(f"(({p}) - ({c})) * (({p}) - ({c}))" for p, c in zip(coords, centre))


def add_nearest(df: DataFrame, coords: list[str], centres: list[list[str]], out: str = "_near") -> DataFrame:
    """Add ``out`` = struct(d, i): the least squared distance to the given centres
    and the lowest centre index reaching it.

    ``coords`` and the centre coordinates are SQL expressions over the row
    (literals or columns). The distances are computed once as plain doubles;
    the minimum is a ``least`` of them and the index the first centre equal to
    it. A centre with a null coordinate has a null distance and is skipped.
    Everything is one code-generated projection built from SQL text, so the
    number of centres costs nothing on the Python side.
    """
    k = len(centres)
    dists = [f"{_sq_sql(coords, cen)} AS `_q_d{i}`" for i, cen in enumerate(centres)]
    low = f"least({', '.join(f'`_q_d{i}`' for i in range(k))})" if k > 1 else "`_q_d0`"
    # never null (-1 when no centre is usable), so joins on it infer no null filters
    idx = "coalesce(CASE " + " ".join(f"WHEN `_q_d{i}` = `_q_m` THEN {i}" for i in range(k)) + " END, -1)"
    keep = [f"`{c}`" for c in df.columns]
    return (df.selectExpr(*keep, *dists)
            .selectExpr(*keep, *[f"`_q_d{i}`" for i in range(k)], f"{low} AS `_q_m`")
            .selectExpr(*keep, f"named_struct('d', `_q_m`, 'i', {idx}) AS `{out}`"))


def literal_centres(centres: list[tuple]) -> list[list[str]]:
    return [[f"CAST({float(v)!r} AS DOUBLE)" for v in c] for c in centres]


def column_coords(cols: list[str]) -> list[str]:
    return [f"CAST(`{c}` AS DOUBLE)" for c in cols]
