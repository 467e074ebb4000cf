"""Word counts per 10-second arrival window while lines stream in.

Lines are de-duplicated by line id with streaming state, so a line delivered
again in a later batch is not counted twice. Each micro-batch counts its own
lines per (window, word) and writes them to its own folder
``<prefix>-<batch>.<suffix>``; a replayed batch overwrites its folder, so a
restart from the checkpoint neither loses nor repeats a line. Counts are
never carried from one window to another; the whole-table count of a window
is the sum of the batch folders, whatever batch a late line arrived in.

Run as a job:
``python -m quarry.streaming.word_count <source> <output prefix> <checkpoint> [suffix]``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_on_space
from quarry.session import scratch_path
from quarry.sources.tables import SCHEMAS, stream_path
from quarry.streaming.common import run_available

WINDOW = "10 seconds"
SUFFIX = "counts"


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded text lines from a socket (one ``value`` column)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def window_counts(lines: DataFrame, window: str = WINDOW) -> DataFrame:
    """Raw (untrimmed, case-kept) token counts per arrival window."""
    tokens = lines.select(F.window("received_at", window).start.alias("window_start"),
                          F.explode(split_on_space(F.col("value"))).alias("word"))
    return tokens.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def batch_folder(prefix: str, batch_id: int, suffix: str = SUFFIX) -> str:
    return f"{prefix}-{batch_id}.{suffix}"


def run(spark: SparkSession, source: str, prefix: str, checkpoint: str, suffix: str = SUFFIX,
        available_now: bool = True, files_per_trigger: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["text_lines"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(stream_path(source)).dropDuplicates(["line_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        window_counts(batch).write.mode("overwrite").json(batch_folder(prefix, batch_id, suffix))

    return run_available(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def run_live(spark: SparkSession, folder: str, prefix: str, checkpoint: str, suffix: str = SUFFIX, available_now: bool = False):
    """Count the words of plain text files as they arrive in ``folder``.

    A batch starts every 10 seconds (or once, over all present files, with
    ``available_now``) and writes the counts of what arrived in it to a folder of its own.
    """
    lines = spark.readStream.text(folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.select(F.explode(split_on_space(F.col("value"))).alias("word"))
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        counts.write.mode("overwrite").json(batch_folder(prefix, batch_id, suffix))

    return run_available(lines.writeStream.trigger(processingTime=WINDOW).foreachBatch(write_batch), checkpoint, available_now)


def read_live_result(spark: SparkSession, prefix: str, suffix: str = SUFFIX) -> DataFrame:
    """Counts over all batches of :func:`run_live`."""
    parts = spark.read.schema("word string, count long").json(f"{prefix}-*.{suffix}")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def read_result(spark: SparkSession, prefix: str, suffix: str = SUFFIX) -> DataFrame:
    """Whole-table counts: the sum of every batch's counts per (window, word)."""
    parts = spark.read.schema("window_start timestamp, word string, count long").json(f"{prefix}-*.{suffix}")
    return parts.groupBy("window_start", "word").agg(F.sum("count").alias("count"))


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "word-count")
    run(spark, f"{base.rstrip('/')}/text_lines.parquet", f"{out}/batch", f"{out}/checkpoint")
    return read_result(spark, f"{out}/batch")


# DuckDB statement over a view named text_lines.
STREAM_WORD_COUNT_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) line_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at, value, rtrim(value, ' ') AS s FROM text_lines),
t AS (SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
             unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS word
      FROM l)
SELECT window_start, word, CAST(COUNT(*) AS BIGINT) AS count FROM t GROUP BY 1, 2
"""


def main(argv: list[str]) -> int:
    from quarry.session import build_session
    if len(argv) not in (3, 4):
        print("usage: python -m quarry.streaming.word_count <source> <output prefix> <checkpoint> [suffix]",
              file=sys.stderr)
        return 2
    spark = build_session(app_name="stream-word-count")
    query = run(spark, argv[0], argv[1], argv[2], *(argv[3:4] or []), available_now=False)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
