"""Length grades of posts kept current while posts stream in.

A stateless projection written by the file sink: the sink's log and the
checkpoint make each row appear exactly once even across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.posts import budget_grade
from quarry.session import scratch_path
from quarry.sources.tables import read_table_stream, SCHEMAS, stream_path
from quarry.streaming.common import run_available

from pyspark.sql import functions as F


def grade_stream(posts: DataFrame) -> DataFrame:
    remaining, colour = budget_grade(F.col("text"))
    return posts.select("seq", remaining.alias("remaining"), colour.alias("colour"))


def run(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
        files_per_trigger: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["posts"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = grade_stream(reader.parquet(stream_path(source)))
    return run_available(stream.writeStream.format("parquet").option("path", output), checkpoint, available_now)


def read_result(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("seq long, remaining int, colour string").parquet(output)


def stream_length_budget(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "length-budget")
    run(spark, f"{base.rstrip('/')}/posts.parquet", f"{out}/table", f"{out}/checkpoint")
    return read_result(spark, f"{out}/table")
