"""Parquet tables of the data set, read with their declared schemas.

Every table lives at ``<base>/<name>.parquet``. Reading through the DataFrame
reader keeps column pruning and filter pushdown available to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHONE = T.StructType([T.StructField("type", T.StringType()), T.StructField("number", T.StringType())])
ADDRESS = T.StructType([
    T.StructField("street_address", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ledger": T.StructType([
        T.StructField("entry_id", T.LongType()), T.StructField("account", T.LongType()),
        T.StructField("kind", T.StringType()), T.StructField("amount", T.LongType()),
        T.StructField("posted_at", T.TimestampType()), T.StructField("memo", T.StringType()),
    ]),
    "accounts": T.StructType([
        T.StructField("account", T.LongType()), T.StructField("group_id", T.LongType()),
        T.StructField("first_name", T.StringType()), T.StructField("address", ADDRESS),
        T.StructField("phone_numbers", T.ArrayType(PHONE)), T.StructField("opened_at", T.TimestampType()),
    ]),
    "postings": T.StructType([
        T.StructField("posting_type", T.IntegerType()), T.StructField("id", T.LongType()),
        T.StructField("accepted_answer", T.LongType()), T.StructField("parent_id", T.LongType()),
        T.StructField("score", T.IntegerType()), T.StructField("tag", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()), T.StructField("value", T.StringType()),
    ]),
    "posts": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()), T.StructField("retweets", T.DoubleType()),
        T.StructField("retweet_count", T.DoubleType()),
    ]),
    "pixels": T.StructType([
        T.StructField("image_id", T.LongType()), T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()), T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()), T.StructField("r", T.IntegerType()),
        T.StructField("g", T.IntegerType()), T.StructField("b", T.IntegerType()),
        T.StructField("a", T.IntegerType()),
    ]),
    "points": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "words": T.StructType([T.StructField("word", T.StringType())]),
    "edges": T.StructType([
        T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
        T.StructField("label", T.StringType()),
    ]),
    "books": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
    ]),
    "profiles": T.StructType([
        T.StructField("track_id", T.LongType()), T.StructField("pos", T.LongType()),
        T.StructField("height", T.DoubleType()),
    ]),
    "image_files": T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table. Known tables are read with their declared schema.

    The wide survey table has a schema derived from its own header instead
    (see :func:`quarry.plans.survey.read_survey`).
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The streaming file source lists folders; a single file is reached through a
    one-match glob on its last character.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its files, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(table_path(base, name)))
