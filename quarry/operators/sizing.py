"""Partition counts chosen from measured sizes.

Iterative jobs read the same table once per round; giving that table a
partition count proportional to its row count keeps a round over a small
table to a few tasks while a large table keeps its parallelism.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 1_000_000


def materialize(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION,
                work_per_row: int = 1) -> tuple[DataFrame, int]:
    """Checkpoint ``df``, then coalesce it to about one partition per
    ``rows_per_partition / work_per_row`` rows.

    ``work_per_row`` is the relative cost of a row in the rounds that follow
    (for example the number of centres each point is compared with). Returns
    the table and its row count. Coalescing merges partitions without a
    shuffle; a table too costly for its partitions is spread by one round-robin
    shuffle.
    """
    counted = Observation()
    saved = df.observe(counted, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    n = int(counted.get["rows"])
    parts = max(1, math.ceil(n * work_per_row / rows_per_partition))
    have = saved.rdd.getNumPartitions()
    if parts < have:
        saved = saved.coalesce(parts)
    elif parts > have:
        saved = saved.repartition(parts).checkpoint(eager=True)
    return saved, n


def input_partitions(df: DataFrame) -> int:
    """About how many read splits the inputs of ``df`` have, from the plan's size statistics.

    Runs nothing, unlike counting the partitions of a plan with a shuffle. Inputs of
    unknown size count as none.
    """
    conf = df.sparkSession.conf
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    split = df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    unknown = int(conf.get("spark.sql.defaultSizeInBytes", str(2 ** 63 - 1)).rstrip("b"))
    return math.ceil(sum(size for size in sizes if size < unknown) / split)
