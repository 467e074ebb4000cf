"""Round brackets without a partner in texts that run over many lines.

Brackets are first matched within each line, in parallel. What a line leaves over is some
closing brackets followed by some opening ones; only lines that leave any take part in the
rest. Over these, the depth of a text is a running sum. A closing bracket has no partner
if it takes the depth below everything before it, an opening one if the depth never again
falls below the level that it opened. Both need only the lowest depth before and after a
line, which is found per chunk of consecutive lines and then over the few chunks of a text,
so that a very long text is spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.scans import chunk_width
from quarry.operators.sizing import materialize
from quarry.sources.tables import read_table
from quarry.worker import ship_module


def left_over(text: str) -> tuple[list[int], list[int]]:
    """Positions of the closing and of the opening brackets that have no partner in ``text``."""
    closes, opens = [], []
    for at, ch in enumerate(text):
        if ch == "(":
            opens.append(at)
        elif ch == ")":
            if opens:
                opens.pop()
            else:
                closes.append(at)
    return closes, opens


def left_over_brackets(text: Column) -> Column:
    """:func:`left_over` as a struct of ``closes`` and ``opens``."""
    ship_module(__name__)

    @F.pandas_udf("closes array<int>, opens array<int>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([left_over(text) for text in texts], columns=["closes", "opens"])

    return found.asNondeterministic()(text)  # so that the filter on its result doesn't run it again


def brackets_without_partner(lines: DataFrame, width: int | None = None) -> DataFrame:
    """``source``, ``line_id``, ``pos`` and ``bracket`` of every bracket without a partner.

    A text is the ``value`` of all lines of one ``source`` by ascending ``line_id``. Rows with
    the same line id are copies of one line; null values are empty, and lines without a source
    form a text of their own. ``width`` is the range of line ids that one task scans at a time.
    """
    lines = lines.select("source", "line_id", "value").distinct()
    width = width or chunk_width(lines, "line_id")
    matched = (lines.where(F.col("value").rlike("[()]"))
               .select("source", "line_id", left_over_brackets(F.col("value")).alias("b"))
               .where((F.size("b.closes") > 0) | (F.size("b.opens") > 0)))
    left, _ = materialize(matched.select("source", "line_id", "b.closes", "b.opens",
                                         F.floor(F.col("line_id") / width).alias("chunk")))

    # Depths relative to the start of the chunk. A line is at its lowest between its closing and opening brackets.
    in_chunk = Window.partitionBy("source", "chunk").orderBy("line_id")
    low = F.sum(F.size("opens") - F.size("closes")).over(in_chunk) - F.size("opens")
    local = (left.withColumn("low", low)
             .withColumn("before", F.min("low").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("after", F.min("low").over(in_chunk.rowsBetween(1, Window.unboundedFollowing))))

    chunks = local.groupBy("source", "chunk").agg(
        F.sum(F.size("opens") - F.size("closes")).alias("rise"), F.min("low").alias("chunk_low"))
    in_text = Window.partitionBy("source").orderBy("chunk")
    earlier = in_text.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("start", F.coalesce(F.sum("rise").over(earlier), F.lit(0)))
              .withColumn("chunk_low", F.col("start") + F.col("chunk_low"))
              .select(F.col("source").alias("of"), F.col("chunk").alias("part"), "start",
                      F.min("chunk_low").over(earlier).alias("chunks_before"),
                      F.min("chunk_low").over(in_text.rowsBetween(1, Window.unboundedFollowing)).alias("chunks_after")))

    # The last closing brackets reach new lows; the first opening ones lie at or below all that follows.
    joined = local.join(chunks, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part")))
    depth = F.col("start") + F.col("low")
    lowest_before = F.least(F.lit(0), F.col("chunks_before"), F.col("start") + F.col("before"))
    lowest_after = F.least(F.col("chunks_after"), F.col("start") + F.col("after"))
    n_closes = F.least(F.size("closes"), F.greatest(F.lit(0), lowest_before - depth)).cast("int")
    n_opens = F.least(F.size("opens"), F.greatest(F.lit(0), F.coalesce(lowest_after - depth, F.size("opens")))).cast("int")
    named = lambda positions, bracket: F.transform(
        positions, lambda at: F.struct(at.alias("pos"), F.lit(bracket).alias("bracket")))
    alone = F.concat(named(F.slice("closes", F.size("closes") - n_closes + 1, n_closes), ")"),
                     named(F.slice("opens", F.lit(1), n_opens), "("))
    return joined.select("source", "line_id", F.inline(alone))


def unmatched_brackets(spark: SparkSession, base: str) -> DataFrame:
    """Every bracket without a partner in the whole text of each relay."""
    return brackets_without_partner(read_table(spark, base, "text_lines"))


# DuckDB statement over a view named text_lines: depth after every single bracket, compared with all before and after.
UNMATCHED_BRACKETS_SQL = """
WITH chars AS (
  SELECT source, line_id, value, unnest(range(length(value))) AS i
  FROM (SELECT DISTINCT ON (line_id) source, line_id, value FROM text_lines) l),
brackets AS (
  SELECT source, line_id, CAST(i AS INTEGER) AS pos, substr(value, i + 1, 1) AS bracket FROM chars
  WHERE substr(value, i + 1, 1) IN ('(', ')')),
depths AS (
  SELECT *, sum(CASE bracket WHEN '(' THEN 1 ELSE -1 END) OVER (PARTITION BY source ORDER BY line_id, pos) AS depth
  FROM brackets),
lows AS (
  SELECT *, min(depth) OVER (PARTITION BY source ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         min(depth) OVER (PARTITION BY source ORDER BY line_id, pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
  FROM depths)
SELECT source, line_id, pos, bracket FROM lows
WHERE CASE bracket WHEN ')' THEN depth < least(0, coalesce(before, 0)) ELSE coalesce(after, depth) >= depth END
"""
