"""Clustering and sampling of 3-D points.

Valid points have a non-null feature array of exactly three values. The
k-means loop runs on the driver and touches the data once per round through
a narrow assignment and a partial aggregation (see
:mod:`quarry.operators.kmeans`); samples are chosen by hashing ids, so they are
repeatable for a seed however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import dot_product, euclidean_norm, power_sum
from quarry.operators import kmeans
from quarry.operators.ordering import rows_at_ranks, top_k
from quarry.operators.sizing import materialize
from quarry.sources.tables import read_table

K = 32
ETA = 0.01
MAX_ROUNDS = 100
SEED = 42
WEIGHTS = [1.0, 2.0, 3.0]
COORDS = ["x", "y", "z"]


def lattice(steps: int = 4, low: float = 0.125, step: float = 0.25) -> list[tuple]:
    """Centres (low + step*i, low + step*j, low + step*k), numbered 16*i + 4*j + k."""
    return [(low + step * i, low + step * j, low + step * k)
            for i in range(steps) for j in range(steps) for k in range(steps)]


def valid_points(points: DataFrame) -> DataFrame:
    ok = points.where(F.col("features").isNotNull() & (F.size("features") == 3))
    # get() tolerates a short array: filters Spark infers later may run before the size check
    return ok.select("id", "features", *[F.get("features", i).alias(c) for i, c in enumerate(COORDS)])


def seed_centres(valid: DataFrame, k: int = K) -> list[tuple]:
    """The k valid points with the smallest md5 of the id's decimal text, in that order."""
    picked = top_k(valid, [F.md5(F.col("id").cast("string")), F.col("id")], k).collect()
    return [tuple(float(r[c]) for c in COORDS) for r in picked]


def fit(valid: DataFrame, k: int = K, eta: float = ETA, max_rounds: int = MAX_ROUNDS) -> kmeans.KMeansResult:
    pts, _ = materialize(valid.select(*COORDS), work_per_row=k)
    return kmeans.lloyd(pts, COORDS, seed_centres(valid, k), max_rounds=max_rounds, eta=eta, stop="each")


def hashed_unit(seed: int, *cols) -> F.Column:
    """A repeatable pseudo-random double in [0, 1) from the seed and the columns."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


# ---------------------------------------------------------------- jobs

def _valid(spark: SparkSession, base: str) -> DataFrame:
    return valid_points(read_table(spark, base, "points"))


def kmeans_points(spark: SparkSession, base: str) -> DataFrame:
    result = fit(_valid(spark, base))
    rows = [(i, *c, m) for i, (c, m) in enumerate(zip(result.centres, result.members))]
    return spark.createDataFrame(rows, "centre int, x double, y double, z double, members long")


def cluster_snr(spark: SparkSession, base: str) -> DataFrame:
    valid = _valid(spark, base)
    result = fit(valid)
    if result.centres:
        valid = kmeans.with_nearest(valid, COORDS, result.centres)
        dist = F.sqrt(F.col("_near.d"))
    else:
        dist = F.lit(None).cast("double")
    sums = valid.select(F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2).alias("len"),
                        dist.alias("dist")) \
        .agg(F.sum("len").alias("sound"), F.sum("dist").alias("noise"))
    return sums.select(F.when(F.col("noise") != 0, F.col("sound") / F.col("noise")).alias("snr"))


def assign_nearest(spark: SparkSession, base: str) -> DataFrame:
    labelled = kmeans.assign(_valid(spark, base), COORDS, lattice())
    return labelled.select("id", F.col("centre").cast("int").alias("centre"), "dist2")


def update_centroids(spark: SparkSession, base: str) -> DataFrame:
    return kmeans.update_centroids(_valid(spark, base), COORDS, lattice())


def uniform_sample(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Exactly min(k, n) distinct rows without replacement: the k smallest hashes
    of (seed, id). The choice depends only on the seed and the ids, never on
    partitioning, and each task sends at most k rows to the final selection."""
    return top_k(points, [F.xxhash64(F.lit(seed), F.col("id")), F.col("id")], k)


def sample_uniform(spark: SparkSession, base: str, k: int = 45, seed: int = SEED) -> DataFrame:
    return uniform_sample(read_table(spark, base, "points"), k, seed).select("id", "features")


def sample_with_replacement(spark: SparkSession, base: str, k: int = K, seed: int = SEED) -> DataFrame:
    """k independent uniform draws: draw d takes the valid point with the least
    hash of (seed, d, id). All k minima come from one aggregation pass."""
    valid = _valid(spark, base)
    picks = valid.agg(*[
        F.min(F.struct(F.xxhash64(F.lit(seed), F.lit(d), F.col("id")).alias("h"), F.col("id").alias("id")))["id"]
        .alias(f"d{d}") for d in range(k)])
    draws = picks.select(F.posexplode(F.array(*[F.col(f"d{d}") for d in range(k)])).alias("draw", "id")) \
        .where(F.col("id").isNotNull())
    return (F.broadcast(draws).join(valid.select("id", "features"), "id")
            .select(F.col("draw").cast("int").alias("draw"), "id", "features"))


def sample_strided(spark: SparkSession, base: str, k: int = K) -> DataFrame:
    valid = _valid(spark, base).select("id", "features")
    n = valid.count()
    if n == 0:
        return spark.createDataFrame([], "draw int, id long, features array<double>")
    step = n // k
    draws = spark.createDataFrame([(i, i * step) for i in range(k)], "draw int, pos long")
    picked = rows_at_ranks(valid, "id", [i * step for i in range(k)], name="pos")
    return F.broadcast(draws).join(picked, "pos").select("draw", "id", "features")


def generate_points(spark: SparkSession, base: str, k: int = K, seed: int = SEED) -> DataFrame:
    """As many synthetic clustered points as the points table holds."""
    n = read_table(spark, base, "points").count()
    ids = spark.range(n)
    coords = [((F.col("id") + c) % k) / float(k) + hashed_unit(seed, F.col("id"), F.lit(c)) / 2
              for c in (1, 5, 7)]
    return ids.select(F.col("id"), F.array(*coords).alias("features"))


def point_projection(spark: SparkSession, base: str) -> DataFrame:
    points = read_table(spark, base, "points")
    return points.select("id", dot_product(F.col("features"), WEIGHTS).alias("dot"))


def point_norms(spark: SparkSession, base: str) -> DataFrame:
    points = read_table(spark, base, "points")
    return points.select("id", euclidean_norm(F.col("features")).alias("norm2"),
                         power_sum(F.col("features"), 3.5).alias("pow_sum"))


# DuckDB statements over a view named points.
_VALID = "(SELECT id, features[1] AS x, features[2] AS y, features[3] AS z FROM points WHERE len(features) = 3)"
_LATTICE = """(SELECT 16 * i + 4 * j + k AS centre, 0.125 + 0.25 * i AS cx, 0.125 + 0.25 * j AS cy,
                      0.125 + 0.25 * k AS cz
               FROM range(4) a(i), range(4) b(j), range(4) c(k))"""
ASSIGN_NEAREST_SQL = f"""
SELECT id, CAST(arg_min(centre, row(d, centre)) AS INTEGER) AS centre, MIN(d) AS dist2 FROM (
  SELECT p.id, l.centre, (p.x - l.cx) * (p.x - l.cx) + (p.y - l.cy) * (p.y - l.cy) + (p.z - l.cz) * (p.z - l.cz) AS d
  FROM {_VALID} p, {_LATTICE} l) t
GROUP BY id
"""
UPDATE_CENTROIDS_SQL = f"""
SELECT l.centre::INTEGER AS centre, COALESCE(a.x, l.cx) AS x, COALESCE(a.y, l.cy) AS y, COALESCE(a.z, l.cz) AS z,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS members
FROM {_LATTICE} l LEFT JOIN (
  SELECT n.centre, AVG(p.x) AS x, AVG(p.y) AS y, AVG(p.z) AS z, COUNT(*) AS n
  FROM ({ASSIGN_NEAREST_SQL}) n JOIN {_VALID} p USING (id) GROUP BY n.centre) a ON a.centre = l.centre
"""
POINT_PROJECTION_SQL = """
SELECT id, CASE WHEN features IS NULL THEN NULL ELSE
  COALESCE(list_sum(list_transform(range(1, least(len(features), 3) + 1), lambda i: features[i] * i)), 0.0) END AS dot
FROM points
"""
POINT_NORMS_SQL = """
SELECT id, CASE WHEN features IS NOT NULL THEN sqrt(COALESCE(list_sum(list_transform(features, lambda v: v * v)), 0.0)) END AS norm2,
       CASE WHEN features IS NOT NULL THEN COALESCE(list_sum(list_transform(features, lambda v: pow(abs(v), 3.5))), 0.0) END AS pow_sum
FROM points
"""
