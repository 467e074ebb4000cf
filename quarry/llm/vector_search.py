"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, the graph is cut into
equally large parts with few links between them, and a small network learns which parts
a vector's neighbours lie in (:mod:`quarry.llm.partition_model`). Every vector is then
stored in its most probable part, and a query is compared with all vectors of its
several most probable parts. How many parts are searched is measured on the sample, so
that :data:`RECALL` of the true neighbours are found there.

Parts are cut into blocks of bounded size, so that one part, or copies of one vector,
may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import partition_model
from quarry.llm.partition_model import PartitionModel, directions, fit_partitions
from quarry.sources.tables import read_table
from quarry.worker import ship_module

#: Vectors in the sample that the partitions are learned from, chosen by a hash of their id.
SAMPLE_ROWS = 8192
ROWS_PER_PART, MAX_PARTS = 2_000, 256
RECALL = 0.95
BLOCK_ROWS = 20_000
NEIGHBOURS = 20


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def parts_to_search(model: PartitionModel, sample: np.ndarray, k: int, recall: float) -> int:
    """The fewest most probable parts that hold ``recall`` of the sample's true neighbours."""
    asked = sample[:1024]
    near = asked.astype(np.float64) @ sample.T.astype(np.float64)
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    true = np.argpartition(-near, min(k, len(sample) - 1) - 1, axis=1)[:, :k]
    home = model.chances(sample).argmax(axis=1)
    ranks = np.argsort(np.argsort(-model.chances(asked), axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(ranks, home[true], axis=1).ravel() + 1
    return int(np.quantile(needed, recall, method="higher"))


def learn_routes(vectors: DataFrame, rows: int, k: int, recall: float) -> tuple[PartitionModel | None, int]:
    """The model and the number of parts to search; no model for tables of one part."""
    parts = min(MAX_PARTS, rows // ROWS_PER_PART)
    if parts < 2:
        return None, 1
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE_ROWS).collect()
    sample = np.array([row[0] for row in rows], dtype=np.float64)
    model = fit_partitions(sample, parts)
    return model, parts_to_search(model, sample, k, recall)


def _router(model: PartitionModel | None, searched: int) -> Callable:
    def route(vectors: pd.Series) -> pd.Series:
        if model is None or not len(vectors):
            return pd.Series([[0]] * len(vectors), dtype=object)
        chances = model.chances(np.stack(vectors.to_list()))
        return pd.Series(list(np.argsort(-chances, axis=1, kind="stable")[:, :searched].astype(np.int32)))
    return route


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, step: int = 256) -> Iterator[pd.DataFrame]:
    """Each query's ``k`` nearest rows of one block; exact, ties to the smaller id.

    Matrix products may differ in the last digits between equal vectors, so they only
    select: all rows within a margin of the k-th best get their product summed anew in
    one fixed order.
    """
    points, ids = np.stack(rows["embedding"].to_list()).astype(np.float64), rows["vec_id"].to_numpy()
    longest = np.linalg.norm(points, axis=1).max()
    for start in range(0, len(queries), step):
        asked = queries.iloc[start:start + step]
        vectors, own = np.stack(asked["vector"].to_list()).astype(np.float64), asked["query_id"].to_numpy()
        rough = vectors @ points.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        margin = 1e-12 * longest * np.linalg.norm(vectors, axis=1)
        kth = np.partition(rough, len(ids) - min(k, len(ids)), axis=1)[:, len(ids) - min(k, len(ids))]
        query, row = np.nonzero((rough >= (kth - margin)[:, None]) & (rough > -np.inf))
        score = np.zeros(len(query))
        for d in range(points.shape[1]):
            score += vectors[query, d] * points[row, d]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        yield pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": score[best]})


def _in_blocks(k: int) -> Callable:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(nearest_in_block(queries, rows, k), ignore_index=True)
    return search


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner product in double
    precision) of the ``k`` nearest vectors found for every row that ``asked`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``, which must be of one length. Rows that are
    not :func:`usable` neither ask nor answer. A row is never its own neighbour; a table
    with fewer than ``k`` others returns them all.
    """
    ship_module(partition_model.__name__)
    ship_module(__name__)
    vectors = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    model, searched = learn_routes(vectors, vectors.count(), k, recall)
    route = lambda n: F.pandas_udf(_router(model, n), "array<int>")(F.col("embedding"))
    rows = vectors.withColumn("part", route(1)[0])
    queries = (vectors.where(asked).withColumn("part", F.explode(route(searched)))
               .select("part", F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector")))
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    grid = F.broadcast(blocks(rows, "row_blocks").join(blocks(queries, "query_blocks"), "part"))  # at most MAX_PARTS rows
    own = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = rows.join(grid, "part").withColumn("row_block", own("vec_id", "row_blocks")).withColumn("query_block", every("query_blocks"))
    queries = queries.join(grid, "part").withColumn("query_block", own("query_id", "query_blocks")).withColumn("row_block", every("row_blocks"))
    cell = ["part", "row_block", "query_block"]
    found = (queries.select(*cell, "query_id", "vector").groupBy(*cell)
             .cogroup(rows.select(*cell, "vec_id", "embedding").groupBy(*cell))
             .applyInPandas(_in_blocks(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, searched among all."""
    return nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
