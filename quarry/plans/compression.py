"""Text compressed with a prefix code built from its own character frequencies.

Characters are counted by Spark. Only the distinct ones, at most as many as Unicode has,
reach the driver, where the code is built; the code table then travels with the tasks
that encode or decode lines.
"""

from __future__ import annotations

import heapq
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import code_points
from quarry.plans.text import unique_lines
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.worker import ship_module

CODE_TABLE = "ch string, code string"


def prefix_codes(counts: dict[str, int]) -> dict[str, str]:
    """A code of 0s and 1s for every character, none the beginning of another.

    The two lightest trees are joined until one is left. Of equally heavy trees, single
    characters come first, by code point, then joined trees, the oldest first.
    """
    trees = [(count, place, ch) for place, (ch, count) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0])))]
    made = len(trees)
    while len(trees) > 1:
        left, right = heapq.heappop(trees), heapq.heappop(trees)
        heapq.heappush(trees, (left[0] + right[0], made, (left[2], right[2])))
        made += 1
    codes, open_trees = {}, [(tree, "") for _, _, tree in trees]
    while open_trees:
        tree, code = open_trees.pop()
        if isinstance(tree, str):
            codes[tree] = code or "0"
        else:
            open_trees += [(tree[0], code + "0"), (tree[1], code + "1")]
    return codes


def learn_codes(lines: DataFrame) -> dict[str, str]:
    """The code of the characters in the column ``value``."""
    counts = lines.select(F.explode(code_points(F.col("value"))).alias("ch")).groupBy("ch").count()
    return prefix_codes({row["ch"]: row["count"] for row in counts.collect()})


def encoded(value: Column, codes: dict[str, str]) -> Column:
    """The codes of all characters of a text, joined; null for null."""
    ship_module(__name__)
    table = str.maketrans(codes)
    return F.pandas_udf(lambda values: values.map(lambda text: text.translate(table), na_action="ignore"), "string")(value)


def decoded(bits: Column, codes: dict[str, str]) -> Column:
    """The text that :func:`encoded` turned into ``bits``."""
    ship_module(__name__)
    chars = {code: ch for ch, code in codes.items()}

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        code = re.compile("|".join(sorted(chars, key=len)) or "$")
        return values.map(lambda text: code.sub(lambda found: chars[found[0]], text), na_action="ignore")

    return decode(bits)


def write_code_table(spark: SparkSession, codes: dict[str, str], path: str) -> None:
    spark.createDataFrame(list(codes.items()), CODE_TABLE).write.parquet(path)


def read_code_table(spark: SparkSession, path: str) -> dict[str, str]:
    return dict(spark.read.schema(CODE_TABLE).parquet(path).collect())


def encode_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """``line_id`` and ``bits`` of every line; the code table is written to ``table_path``."""
    codes = learn_codes(lines)
    write_code_table(lines.sparkSession, codes, table_path)
    return lines.select("line_id", encoded(F.col("value"), codes).alias("bits"))


def encode_text(spark: SparkSession, base: str) -> DataFrame:
    """The received lines, each once, in the code made for them."""
    return encode_lines(unique_lines(read_table(spark, base, "text_lines")), scratch_path(spark, "code-table"))
