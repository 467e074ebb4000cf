"""Breadth-first search over an edge table, one level per round.

Each round joins the current frontier to the edges, removes states already
reached (anti join), and keeps for every new state the best incoming step. A
state's shortest paths are ordered label by label; because all paths to one
level have equal length, that order is (order of the parent's path, label),
so each state carries one number that orders its path within its level: the
parent's number times the count of labels, plus the label's place among them.
Only when these numbers would outgrow a long are they replaced by dense ranks.

A search may also follow the moves backward, from one state to those that lead to it.
Its paths begin at the state found last, so there the label counts before the number
of the parent.

The edges are dealt by target state once and kept, and so are the states of every
level. A round therefore moves only its frontier, however many states were reached
before. Every level is written and read back, so no plan grows with the depth.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number
from quarry.operators.sizing import ROWS_PER_PARTITION, materialize
from quarry.session import scratch_path

LEVEL = "node long, dist int, prev long, label string, prank long"
#: Tables of reached states that are merged into one.
BLOCK = 3


@dataclass
class Levels:
    """The levels 0 to ``depth`` of a search, each in a folder of its own."""

    spark: SparkSession
    folder: str
    depth: int = 0

    def between(self, first: int, last: int) -> DataFrame:
        return self.spark.read.schema(LEVEL).parquet(*(self._path(dist) for dist in range(first, last + 1)))

    def level(self, dist: int) -> DataFrame:
        return self.between(dist, dist)

    def all(self) -> DataFrame:
        return self.spark.read.schema(LEVEL).parquet(self.folder).drop("level")

    def store(self, level: DataFrame, dist: int, goals: DataFrame | None) -> tuple[int, int, bool]:
        """Write level ``dist``; returns its size, its highest path number and whether it holds one of ``goals``."""
        seen = Observation()
        if goals is None:
            level = level.withColumn("is_goal", F.lit(False))
        else:
            level = level.join(goals.withColumn("is_goal", F.lit(True)).hint("shuffle_hash"), "node", "left")
        (level.observe(seen, F.count(F.lit(1)).alias("size"), F.max("prank").alias("highest"), F.count_if("is_goal").alias("goals"))
         .drop("is_goal").write.parquet(self._path(dist)))
        found = seen.get
        return found["size"], found["highest"] or 0, found["goals"] > 0

    def _path(self, dist: int) -> str:
        return f"{self.folder}/level={dist}"


# A level with at most this many states is ranked by one sorted window task;
# larger levels use the distributed row numbering.
SMALL_LEVEL = 200_000
# A frontier of at most this many states is broadcast, so no edge is shuffled.
BROADCAST_FRONTIER = 1_000_000
# Path numbers above this are replaced by dense ranks.
MAX_PATH_NUMBER = 2 ** 63 - 1


def _dense_rank(rows: DataFrame, column: str, size: int, name: str) -> DataFrame:
    """``rows``, at most ``size`` of them, with the place of ``column`` among its distinct values, from 1."""
    if size <= SMALL_LEVEL:
        return rows.withColumn(name, F.dense_rank().over(Window.orderBy(column)).cast("long"))
    ranked = global_row_number(rows.select(F.col(column).alias("_value")).distinct(), [F.col("_value")], name="_place",
                               num_partitions=max(1, math.ceil(size / ROWS_PER_PARTITION)))
    return (rows.join(ranked, F.col(column).eqNullSafe(F.col("_value")))
            .withColumn(name, F.col("_place")).drop("_value", "_place"))


class Moves:
    """The distinct edges between different states, dealt by target (column ``node``) into ``parts`` partitions.

    ``place`` is the place of an edge's label in the order of all labels, and ``width``
    is larger than every place.
    """

    def __init__(self, edges: DataFrame):
        edges = edges.select("src", F.col("dst").alias("node"), "label").where(F.col("src") != F.col("dst"))
        labels, count = materialize(edges.select("label").distinct())
        places = _dense_rank(labels, "label", count, "place").withColumnRenamed("label", "_label")
        if count <= BROADCAST_FRONTIER:
            places = F.broadcast(places)
        self.width = count + 1
        self.parts = max(1, math.ceil(edges.count() / ROWS_PER_PARTITION))
        self.by_target = (self.deal(edges.join(places, F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), "node")
                          .distinct().persist())
        self._by_source: DataFrame | None = None

    def deal(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.repartition(self.parts, column)

    def after(self, frontier: DataFrame, size: int) -> DataFrame:
        """The edges that leave the ``size`` states ``src`` of ``frontier``, dealt by target."""
        if size <= BROADCAST_FRONTIER:
            return self.by_target.join(F.broadcast(frontier), "src")
        if self._by_source is None:
            self._by_source = self.deal(self.by_target, "src").persist()
        return self.deal(self._by_source.join(self.deal(frontier, "src"), "src"), "node")

    def release(self) -> None:
        self.by_target.unpersist()
        if self._by_source is not None:
            self._by_source.unpersist()


class Reached:
    """The states of all levels so far, dealt like the edges' targets.

    Every :data:`BLOCK` tables of one tier become one table of the next, so the tables
    stay few and a state is dealt only a few times, however deep the search goes.
    """

    def __init__(self, moves: Moves, levels: Levels):
        self.moves, self.levels = moves, levels
        self.tables: list[tuple[int, int, DataFrame]] = []  # tier, first level, states

    def add(self, dist: int) -> None:
        """Add level ``dist``, the one after the last added."""
        tier, first = 0, dist
        while len(same := [table for table in self.tables if table[0] == tier]) == BLOCK - 1:
            tier, first = tier + 1, same[0][1]
            self._drop(len(same))
        states = self.moves.deal(self.levels.between(first, dist).select("node"), "node").persist()
        self.tables.append((tier, first, states))

    def remove_from(self, rows: DataFrame) -> DataFrame:
        """``rows``, dealt by ``node``, without the states reached so far. Each table is joined by
        itself: Spark would deal a union of them again in every round."""
        return reduce(lambda left, table: left.join(table[2].hint("shuffle_hash"), "node", "left_anti"), self.tables, rows)

    def release(self) -> None:
        self._drop(len(self.tables))

    def _drop(self, count: int) -> None:
        for _ in range(count):
            self.tables.pop()[2].unpersist()


def next_level(moves: Moves, frontier: DataFrame, size: int, reached: Reached, depth: int, path: Column) -> DataFrame:
    """The states first reached by a move from ``frontier`` (``src`` and ``parent_path``), with their best steps.

    ``path`` is the number of a step's path."""
    best = (moves.after(frontier, size).groupBy("node")
            .agg(F.min(F.struct(path.alias("prank"), F.col("src").alias("prev"), "label")).alias("b")))
    return (reached.remove_from(best)
            .select("node", F.lit(depth).alias("dist"), "b.prev", "b.label", "b.prank"))


def bfs(edges: DataFrame, starts: DataFrame, max_depth: int | None = 5000,
        goal: int | DataFrame | None = None, backward: bool = False) -> Levels:
    """Levels of a breadth-first search from the ``starts`` states (column ``node``).

    ``edges`` has src, dst and label. Repeated edges count once and self-loops
    are ignored (they never shorten a path). The search ends when no state is
    new, after ``max_depth`` levels (None: no limit), or with the first level that
    holds the state ``goal`` or, if that is a table, one of its states (column ``node``).
    With ``backward``, a level holds the states from which that many moves lead to
    one of ``starts``, and ``prev`` is the state that the move ``label`` leads to.
    """
    levels = Levels(edges.sparkSession, scratch_path(edges.sparkSession, "levels"))
    moves = Moves(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "label") if backward else edges)
    if isinstance(goal, int):
        goal = edges.sparkSession.createDataFrame([(goal,)], "node long")
    goals = None if goal is None else moves.deal(goal.select("node").distinct(), "node").persist()
    reached = Reached(moves, levels)
    first = (starts.select("node").distinct()
             .select("node", F.lit(0).alias("dist"), F.lit(None).cast("long").alias("prev"),
                     F.lit(None).cast("string").alias("label"), F.lit(1).cast("long").alias("prank")))
    size, highest, at_goal = levels.store(first, 0, goals)
    while size and not at_goal and (max_depth is None or levels.depth < max_depth):
        level, depth = levels.level(levels.depth), levels.depth + 1
        reached.add(levels.depth)
        if (highest + 1) * moves.width > MAX_PATH_NUMBER:
            level, highest = _dense_rank(level, "prank", size, "prank"), size
        parent, place = F.col("parent_path"), F.col("place")
        path = place * (highest + 1) + parent if backward else parent * moves.width + place
        frontier = level.select(F.col("node").alias("src"), F.col("prank").alias("parent_path"))
        size, highest, at_goal = levels.store(next_level(moves, frontier, size, reached, depth, path), depth, goals)
        if size:
            levels.depth = depth
    reached.release()
    moves.release()
    if goals is not None:
        goals.unpersist()
    return levels


WALK_BLOCK = 50


def path_to(levels: Levels, goal: int, depth: int) -> list[str]:
    """Labels of the chosen shortest path to ``goal`` (a state of level ``depth``).

    The walk back follows ``prev`` one level at a time; a block of levels is
    chained into one plan that carries the labels seen so far, so each job
    covers ``WALK_BLOCK`` steps and returns one row.
    """
    labels: list[str] = []
    node, lv = goal, depth
    while lv > 0:
        cur = (levels.level(lv).where(F.col("node") == node)
               .select("prev", F.array(F.col("label")).alias("labels")))
        low = max(0, lv - WALK_BLOCK)
        for j in range(lv - 1, low, -1):
            cur = (levels.level(j).join(F.broadcast(cur.select(F.col("prev").alias("node"), F.col("labels").alias("later"))),
                                        "node")
                   .select("prev", F.concat(F.array(F.col("label")), F.col("later")).alias("labels")))
        row = cur.first()
        labels = list(row["labels"]) + labels
        node, lv = row["prev"], low
    return labels
