"""Lloyd's k-means as a driver loop around distributed steps.

Each round assigns every point to its nearest centre with a narrow projection
(the at most ``k`` centres are a literal in the plan) and aggregates partial
sums per centre, so a round shuffles only ``k`` rows per task and returns ``k``
rows to the driver. The point table is checkpointed once, so every round
starts from the same short plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import add_nearest, column_coords, literal_centres


@dataclass
class KMeansResult:
    centres: list[tuple]
    members: list[int]
    rounds: int


def with_nearest(points: DataFrame, coords: list[str], centres: list[tuple], out: str = "_near") -> DataFrame:
    """Add struct(d, i): squared distance to and index of the nearest centre (lowest index on ties).

    The at most ``k`` centres are literals of one code-generated expression,
    so assignment is a narrow projection: no join, no shuffle.
    """
    return add_nearest(points, column_coords(coords), literal_centres(centres), out)


def _round_stats(points: DataFrame, coords: list[str], weight: str | None, centres: list[tuple],
                 integer: bool) -> dict[int, tuple]:
    w = F.col(weight) if weight else F.lit(1)
    assigned = with_nearest(points, coords, centres).select(
        F.col("_near.i").alias("_c"), *[F.col(c) for c in coords], w.alias("_w"))
    if integer:
        sums = [F.sum(F.col(c).cast("long") * F.col("_w")).alias(f"s{j}") for j, c in enumerate(coords)]
    else:
        sums = [F.sum(F.col(c) * F.col("_w")).alias(f"s{j}") for j, c in enumerate(coords)]
    rows = assigned.groupBy("_c").agg(*sums, F.sum("_w").alias("n")).collect()
    return {r["_c"]: tuple(r[f"s{j}"] for j in range(len(coords))) + (r["n"],) for r in rows}


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def lloyd(points: DataFrame, coords: list[str], seeds: list[tuple], *, weight: str | None = None,
          integer: bool = False, max_rounds: int = 100, eta: float = 0.01,
          stop: str = "each") -> KMeansResult:
    """Run Lloyd's iterations from the given seeds.

    ``integer=True`` keeps integer centres, each the per-component mean
    truncated toward zero. ``stop='each'`` ends after a round in which every
    centre's squared shift is <= ``eta``; ``stop='sum'`` ends after a round in
    which the summed squared shift is < ``eta``. A centre without members stays
    where it is. ``points`` should already be persisted or checkpointed.
    """
    centres = [tuple(c) for c in seeds]
    if not centres:
        return KMeansResult([], [], 0)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        stats = _round_stats(points, coords, weight, centres, integer)
        new = []
        for i, old in enumerate(centres):
            if i in stats and stats[i][-1]:
                n = stats[i][-1]
                sums = stats[i][:-1]
                new.append(tuple(_trunc_div(int(s), int(n)) if integer else s / n for s in sums))
            else:
                new.append(old)
        shifts = [sum((a - b) ** 2 for a, b in zip(o, nw)) for o, nw in zip(centres, new)]
        centres = new
        if stop == "sum":
            if sum(shifts) < eta:
                break
        elif all(s <= eta for s in shifts):
            break
    final = _round_stats(points, coords, weight, centres, integer)
    members = [int(final[i][-1]) if i in final else 0 for i in range(len(centres))]
    return KMeansResult(centres, members, rounds)


def assign(points: DataFrame, coords: list[str], centres: list[tuple], integer: bool = False,
           centre: str = "centre", dist: str = "dist2") -> DataFrame:
    """Label every point with its nearest centre (lowest index on ties) and the squared distance."""
    return (with_nearest(points, coords, centres).withColumn(centre, F.col("_near.i"))
            .withColumn(dist, F.col("_near.d")).drop("_near"))


def update_centroids(points: DataFrame, coords: list[str], centres: list[tuple], centre: str = "centre") -> DataFrame:
    """Per-centre mean of the points nearest to it; a centre with no points keeps
    its coordinates and has 0 members. One row per centre."""
    spark = points.sparkSession
    labelled = assign(points, coords, centres, centre=centre)
    means = labelled.groupBy(centre).agg(*[F.avg(c).alias(f"_m_{c}") for c in coords],
                                         F.count(F.lit(1)).alias("members"))
    lattice = spark.createDataFrame([(i, *[float(v) for v in c]) for i, c in enumerate(centres)],
                                    [centre] + [f"_o_{c}" for c in coords])
    return (lattice.join(F.broadcast(means), centre, "left")
            .select(F.col(centre).cast("int").alias(centre),
                    *[F.coalesce(F.col(f"_m_{c}"), F.col(f"_o_{c}")).alias(c) for c in coords],
                    F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members")))
