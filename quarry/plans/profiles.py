"""Terrain height profiles: sight lines, climbs, smoothing and peak pairs.

Each track is an ordered sequence of heights by position. Scans over a track
use the chunked operators of :mod:`quarry.operators.scans`, so a very long
track is processed by many tasks; prefix cut-offs and last-point removal are
aggregates joined back; close peaks are found by an equi-join on height bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.scans import drop_last, linear_fold, running, take_while
from quarry.sources.tables import read_table

DECAY, GAIN = 0.9, 0.1
PEAK_GAP = 0.5


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profiles")


def line_of_sight(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum of height / pos from 0 at the start of each track."""
    p = _profiles(spark, base)
    ratio = F.when(F.col("pos") > 0, F.col("height") / F.col("pos"))
    out = running(p, ["track_id"], "pos", ratio, "max_ratio", how="max", seed=F.lit(0.0))
    return out.select("track_id", "pos", F.col("max_ratio").cast("double").alias("max_ratio"))


def climb_prefix(spark: SparkSession, base: str) -> DataFrame:
    p = _profiles(spark, base)
    return take_while(p, ["track_id"], "pos", F.col("height") >= 0).select("track_id", "pos", "height")


def smoothed_height(spark: SparkSession, base: str) -> DataFrame:
    p = _profiles(spark, base)
    folded = linear_fold(p, ["track_id"], "pos", "height", DECAY, GAIN, out="smoothed", count="heights")
    tracks = p.select("track_id").distinct()
    return (tracks.join(folded, "track_id", "left")
            .select("track_id", F.coalesce(F.col("smoothed"), F.lit(0.0)).alias("smoothed"),
                    F.coalesce(F.col("heights"), F.lit(0)).cast("long").alias("heights")))


def trim_last(spark: SparkSession, base: str) -> DataFrame:
    return drop_last(_profiles(spark, base), ["track_id"], "pos").select("track_id", "pos", "height")


def close_pairs(values: DataFrame, key: str, value: str, gap: float) -> DataFrame:
    """Pairs (a < b) of keys whose values differ by less than ``gap``.

    Values are cut into bands of width ``gap``; a qualifying pair lies in the
    same or adjacent bands, so each left row probes three band numbers with an
    equi-join instead of meeting every right row.
    """
    banded = values.select(F.col(key), F.col(value), F.floor(F.col(value) / gap).cast("long").alias("band"))
    left = banded.select(F.col(key).alias("a"), F.col(value).alias("va"),
                         F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    right = banded.select(F.col(key).alias("b"), F.col(value).alias("vb"), "band")
    pairs = left.join(right, "band").where((F.col("a") < F.col("b")) & (F.abs(F.col("va") - F.col("vb")) < gap))
    return pairs.select("a", "b", (F.col("va") - F.col("vb")).alias("diff"))


def peak_pairs(spark: SparkSession, base: str) -> DataFrame:
    peaks = (_profiles(spark, base).where(F.col("height").isNotNull())
             .groupBy("track_id").agg(F.max("height").alias("peak")))
    return close_pairs(peaks, "track_id", "peak", PEAK_GAP).select(
        F.col("a").alias("track_a"), F.col("b").alias("track_b"), "diff")


# DuckDB statements over a view named profiles.
LINE_OF_SIGHT_SQL = """
SELECT track_id, pos, GREATEST(0.0, COALESCE(MAX(CASE WHEN pos > 0 THEN height / pos END)
       OVER (PARTITION BY track_id ORDER BY pos), 0.0)) AS max_ratio
FROM profiles
"""
CLIMB_PREFIX_SQL = """
SELECT p.track_id, p.pos, p.height FROM profiles p
LEFT JOIN (SELECT track_id, MIN(pos) AS stop FROM profiles WHERE height IS NULL OR height < 0 GROUP BY 1) s
  USING (track_id)
WHERE s.stop IS NULL OR p.pos < s.stop
"""
TRIM_LAST_SQL = """
SELECT track_id, pos, height FROM profiles p
WHERE pos < (SELECT MAX(pos) FROM profiles q WHERE q.track_id = p.track_id)
"""
PEAK_PAIRS_SQL = """
WITH pk AS (SELECT track_id, MAX(height) AS peak FROM profiles WHERE height IS NOT NULL GROUP BY 1)
SELECT a.track_id AS track_a, b.track_id AS track_b, a.peak - b.peak AS diff
FROM pk a JOIN pk b ON a.track_id < b.track_id AND abs(a.peak - b.peak) < 0.5
"""
SMOOTHED_HEIGHT_SQL = """
WITH RECURSIVE h AS (
  SELECT track_id, height, row_number() OVER (PARTITION BY track_id ORDER BY pos) AS i
  FROM profiles WHERE height IS NOT NULL),
f AS (
  SELECT track_id, 1 AS i, 0.1 * height AS s FROM h WHERE i = 1
  UNION ALL
  SELECT h.track_id, h.i, 0.9 * f.s + 0.1 * h.height FROM f JOIN h ON h.track_id = f.track_id AND h.i = f.i + 1)
SELECT t.track_id, COALESCE(r.s, 0.0) AS smoothed, CAST(COALESCE(r.i, 0) AS BIGINT) AS heights
FROM (SELECT DISTINCT track_id FROM profiles) t
LEFT JOIN (SELECT track_id, arg_max(s, i) AS s, MAX(i) AS i FROM f GROUP BY 1) r USING (track_id)
"""
