"""Moves between puzzle states: state sets and breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import bfs, path_to
from quarry.operators.relational import set_difference, set_intersect, set_union
from quarry.sources.tables import read_table

START_LABEL = "Enter"
MAX_DEPTH = 5000
PATH = "goal long, dist int, path array<string>"


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "edges")


def _ends(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    e = _edges(spark, base)
    return e.select(F.col("src").alias("node")), e.select(F.col("dst").alias("node"))


def all_states(spark: SparkSession, base: str) -> DataFrame:
    sources, targets = _ends(spark, base)
    return set_union(sources, targets)


def through_states(spark: SparkSession, base: str) -> DataFrame:
    sources, targets = _ends(spark, base)
    return set_intersect(sources, targets)


def sink_states(spark: SparkSession, base: str) -> DataFrame:
    sources, targets = _ends(spark, base)
    return set_difference(targets, sources)


def start_states(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("label") == START_LABEL).select(F.col("src").alias("node"))


def bfs_levels(spark: SparkSession, base: str) -> DataFrame:
    e = _edges(spark, base)
    return bfs(e, start_states(e), MAX_DEPTH).all().select("node", "dist", "prev", "label")


def shortest_path(spark: SparkSession, base: str) -> DataFrame:
    e = _edges(spark, base)
    levels = bfs(e, start_states(e), MAX_DEPTH)
    goal = levels.level(levels.depth).agg(F.min("node")).first()[0]
    rows = [] if goal is None else [(goal, levels.depth, path_to(levels, goal, levels.depth))]
    return spark.createDataFrame(rows, PATH)


def moves_to(edges: DataFrame, goal: int | None) -> DataFrame:
    """The moves of the smallest shortest path from a start state to ``goal``; no row if it
    can't be reached. The search goes backward from the goal to the nearest start state, so
    it meets only states that lead to the goal."""
    rows = []
    if goal is not None:
        starts = start_states(edges)
        target = edges.sparkSession.createDataFrame([(goal,)], "node long")
        levels = bfs(edges, target, None, starts, backward=True)
        best = (levels.level(levels.depth).join(starts, "node", "left_semi")
                .agg(F.min(F.struct("prank", "node")).alias("best")).first()["best"])
        if best:
            rows = [(goal, levels.depth, path_to(levels, best["node"], levels.depth)[::-1])]
    return edges.sparkSession.createDataFrame(rows, PATH)


def path_to_goal(spark: SparkSession, base: str, goal: int | None = None) -> DataFrame:
    """:func:`moves_to` the state ``goal``, by default the largest target that is no start state."""
    e = _edges(spark, base)
    if goal is None:
        targets = e.select(F.col("dst").alias("node"))
        goal = targets.join(start_states(e), "node", "left_anti").agg(F.max("node")).first()[0]
    return moves_to(e, goal)


# DuckDB statements over a view named edges.
ALL_STATES_SQL = "SELECT src AS node FROM edges UNION SELECT dst FROM edges"
THROUGH_STATES_SQL = "SELECT src AS node FROM edges INTERSECT SELECT dst FROM edges"
SINK_STATES_SQL = "SELECT dst AS node FROM edges EXCEPT SELECT src FROM edges"
