"""Nested records: books with author lists and account holders with addresses
and phone lists. Arrays are expanded with generators and reshaped with
higher-order functions, all inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import unzip
from quarry.sources.tables import read_table

PHONE_PREFIX = "212"


def trim_space(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def author_rows(spark: SparkSession, base: str) -> DataFrame:
    books = read_table(spark, base, "books")
    return books.select("id", F.posexplode("authors").alias("pos", "author")) \
        .select("id", F.col("pos").cast("int").alias("pos"), "author")


def shared_authors(spark: SparkSession, base: str, min_books: int = 2) -> DataFrame:
    """Trimmed author names occurring in at least ``min_books`` distinct books.

    (book, author) pairs are de-duplicated first, hashing on both, so a
    prolific author is spread over many tasks before the per-author count,
    which is combined map-side.
    """
    books = read_table(spark, base, "books")
    pairs = (books.select("id", F.explode("authors").alias("author"))
             .select("id", trim_space(F.col("author")).alias("author"))
             .where(F.col("author").isNotNull()).distinct())
    return (pairs.groupBy("author").agg(F.count(F.lit(1)).alias("books"))
            .where(F.col("books") >= min_books))


def phone_prefix_names(spark: SparkSession, base: str, prefix: str = PHONE_PREFIX) -> DataFrame:
    acc = read_table(spark, base, "accounts")
    phones = acc.select("account", "first_name", F.explode("phone_numbers").alias("p"))
    return phones.where(F.col("p.number").startswith(prefix)).select("account", "first_name",
                                                                      F.col("p.number").alias("number"))


def accounts_json(spark: SparkSession, base: str) -> DataFrame:
    """Every account record as JSON text, nulls written out, times in UTC ISO-8601."""
    acc = read_table(spark, base, "accounts")
    record = F.struct("account", "group_id", "first_name", "address", "phone_numbers", "opened_at")
    options = {"ignoreNullFields": "false", "timeZone": "UTC",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return acc.select("account", F.to_json(record, options).alias("json"))


def phone_columns(spark: SparkSession, base: str) -> DataFrame:
    acc = read_table(spark, base, "accounts")
    types, numbers = unzip(F.col("phone_numbers"), ["type", "number"])
    return acc.select("account", types.alias("types"), numbers.alias("numbers"))


# DuckDB statements over views named books and accounts.
AUTHOR_ROWS_SQL = """
SELECT id, CAST(i - 1 AS INTEGER) AS pos, authors[i] AS author
FROM books, range(1, len(authors) + 1) r(i)
"""
SHARED_AUTHORS_SQL = """
SELECT author, CAST(COUNT(DISTINCT id) AS BIGINT) AS books FROM (
  SELECT id, trim(a, ' \t\n\r\x0b\x0c') AS author FROM books, unnest(authors) u(a)) t
WHERE author IS NOT NULL GROUP BY author HAVING COUNT(DISTINCT id) >= 2
"""
PHONE_PREFIX_NAMES_SQL = """
SELECT account, first_name, p.number AS number FROM accounts, unnest(phone_numbers) u(p)
WHERE starts_with(p.number, '212')
"""
PHONE_COLUMNS_SQL = """
SELECT account, list_transform(phone_numbers, lambda p: p.type) AS types,
       list_transform(phone_numbers, lambda p: p.number) AS numbers
FROM accounts
"""
