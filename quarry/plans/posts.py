"""Short public posts: de-duplicated sets, rankings, keyword filters and export.

A post's identity is its exact text. Choosing the surviving post of a text is
an aggregation keyed by text with a max/min over a precedence struct, so a text
repeated a huge number of times is combined map-side. Rankings over all posts
use the distributed row numbering of :mod:`quarry.operators.ordering`.

Run the trending report as a job: ``python -m quarry.plans.posts <posts path>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import code_point_length
from quarry.operators.ordering import global_row_number, top_k
from quarry.operators.relational import distinct_by_key
from quarry.session import scratch_path
from quarry.sources.tables import SCHEMAS, read_table

# Device keywords of the two vendor lists, matched as case-sensitive substrings.
FIRST_VENDOR = ["android", "Android", "galaxy", "Galaxy", "nexus", "Nexus"]
SECOND_VENDOR = ["ios", "iOS", "iphone", "iPhone", "ipad", "iPad"]
KEYWORDS = FIRST_VENDOR + SECOND_VENDOR

BUDGET = 140
POPULAR = 50
POST_COLS = ["seq", "user", "text", "retweets"]


def split_posts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts with a share count, quarantined rows without one).

    The count comes from ``retweets`` or else ``retweet_count``, truncated
    toward zero to an int.
    """
    count = F.coalesce(F.col("retweets"), F.col("retweet_count"))
    good = raw.where(count.isNotNull()).select("seq", "user", "text", count.cast("int").alias("retweets_int"))
    bad = raw.where(count.isNull())
    return good, bad


def read_posts_source(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts from parquet, or from JSON: ``.jsonl`` holds one object per line, ``.json``
    either that or one array per file, told apart by the first character of the data."""
    schema = SCHEMAS["posts"]
    if path.lower().endswith((".json", ".jsonl")):
        first = spark.read.text(path).where("trim(value) != ''").first()
        array = first is not None and first[0].lstrip().startswith("[")
        return spark.read.schema(schema).option("multiLine", array).json(path)
    return spark.read.schema(schema).parquet(path)


def posts_of_users(files: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts with a share count, those set aside without one) from files of one user each.

    ``files`` has ``name`` and ``content``, a JSON array of posts that does not say whose they
    are; ``users`` has ``name`` and ``user``. Files without a user are left out. ``pos`` is a
    post's place in its array, from 0. An unreadable array fails the read. A file is parsed
    in one piece, as JSON arrays cannot be split.
    """
    array = F.from_json("content", "array<struct<text:string,retweets:double,retweet_count:double>>", {"mode": "FAILFAST"})
    posts = (files.join(users, "name").select("user", F.posexplode(array).alias("pos", "post"))
             .select("user", "pos", "post.text", F.coalesce("post.retweets", "post.retweet_count").cast("int").alias("retweets")))
    return posts.where("retweets is not null"), posts.where("retweets is null").drop("retweets")


def read_user_files(spark: SparkSession, folder: str, users: DataFrame, quarantine_path: str) -> DataFrame:
    """Posts with a share count from ``<folder>/name=<name>/<any file>``; the others are
    written to ``quarantine_path``. ``users`` tells whose file each name is."""
    files = spark.read.option("wholetext", True).text(folder).withColumnRenamed("value", "content")
    posts, aside = posts_of_users(files, users)
    aside.write.mode("errorifexists").parquet(quarantine_path)
    return posts


def keyed_posts(good: DataFrame) -> DataFrame:
    return good.select("seq", "user", "text", F.col("retweets_int").alias("retweets"))


def union_by_user(posts: DataFrame) -> DataFrame:
    """One post per text: sets per user united in user order, the later set winning,
    the smallest seq winning inside a set (a null user is the first set)."""
    winner = F.max(F.struct(F.col("user").isNotNull().alias("has_user"), F.col("user").alias("u"),
                            (-F.col("seq")).alias("neg_seq"), F.col("seq").alias("seq"),
                            F.col("retweets").alias("retweets")))
    return (posts.groupBy("text").agg(winner.alias("w"))
            .select(F.col("w.seq").alias("seq"), F.col("w.u").alias("user"), "text",
                    F.col("w.retweets").alias("retweets")))


def first_by_text(posts: DataFrame) -> DataFrame:
    """One post per text, the smallest seq winning."""
    return distinct_by_key(posts, ["text"], [F.col("seq")]).select(*POST_COLS)


def mentions_any(text: Column, keywords: list[str]) -> Column:
    """Whether the text contains any keyword (case-sensitive substring); none matches no row."""
    cond = F.lit(False)
    for k in keywords:
        cond = cond | text.contains(k)
    return cond


def ranked(posts: DataFrame) -> DataFrame:
    r = global_row_number(posts, [F.col("retweets").desc(), F.col("text")])
    return r.select("rank", *POST_COLS)


def budget_grade(text: Column, budget: int = BUDGET) -> tuple[Column, Column]:
    remaining = (F.lit(budget) - code_point_length(text)).cast("int")
    colour = F.when(remaining >= 15, "green").when(remaining >= 0, "orange").otherwise("red")
    return remaining, colour


def write_posts(posts: DataFrame, path: str) -> None:
    """One JSON object per line with user, text and retweets; nulls written as null."""
    posts.select("user", "text", "retweets").write.mode("errorifexists") \
        .option("ignoreNullFields", False).json(path)


def read_written_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("user string, text string, retweets int").json(path)


# ---------------------------------------------------------------- jobs

def _good(spark: SparkSession, base: str) -> DataFrame:
    return keyed_posts(split_posts(read_table(spark, base, "posts"))[0])


def _all(spark: SparkSession, base: str) -> DataFrame:
    return union_by_user(_good(spark, base))


def read_posts(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Posts with a share count; rows without one are written, with their seq,
    to a quarantine table (a new folder under the shared checkpoint folder
    unless a path is given)."""
    good, bad = split_posts(read_table(spark, base, "posts"))
    bad.write.mode("errorifexists").parquet(quarantine_path or scratch_path(spark, "posts-quarantine"))
    return good


def all_posts(spark: SparkSession, base: str) -> DataFrame:
    return _all(spark, base)


def distinct_posts(spark: SparkSession, base: str) -> DataFrame:
    return first_by_text(_good(spark, base))


def trending_posts(spark: SparkSession, base: str) -> DataFrame:
    return ranked(_all(spark, base).where(mentions_any(F.col("text"), FIRST_VENDOR + SECOND_VENDOR)))


def most_retweeted(spark: SparkSession, base: str) -> DataFrame:
    return top_k(_all(spark, base), [F.col("retweets").desc(), F.col("text")], 1).select(*POST_COLS)


def posts_by_retweets(spark: SparkSession, base: str) -> DataFrame:
    return ranked(_all(spark, base))


def popular_posts(spark: SparkSession, base: str, threshold: int = POPULAR) -> DataFrame:
    return _all(spark, base).where(F.col("retweets") >= threshold)


def keyword_mentions(spark: SparkSession, base: str, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Posts and share counts per keyword; every keyword is listed, 0 when unmentioned.

    Each post carries the array of keywords it contains, so the posts are read
    once and never paired with the keyword table.
    """
    spark_kw = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    kws = F.array(*[F.lit(k) for k in keywords])
    hits = (_all(spark, base)
            .select(F.explode(F.filter(kws, lambda k: F.col("text").contains(k))).alias("keyword"), "retweets")
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("posts"), F.sum("retweets").alias("retweets")))
    return (F.broadcast(spark_kw).join(hits, "keyword", "left")
            .select("keyword", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                    F.coalesce("retweets", F.lit(0)).cast("long").alias("retweets")))


def length_budget(spark: SparkSession, base: str) -> DataFrame:
    remaining, colour = budget_grade(F.col("text"))
    return read_table(spark, base, "posts").select("seq", remaining.alias("remaining"), colour.alias("colour"))


def write_posts_json(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Export the distinct posts to a new folder and return what parsing it gives back."""
    path = path or scratch_path(spark, "posts-json")
    write_posts(_all(spark, base), path)
    return read_written_posts(spark, path)


# DuckDB statements over a view named posts.
_GOOD = """(SELECT seq, "user", text, CAST(trunc(COALESCE(retweets, retweet_count)) AS INTEGER) AS retweets
           FROM posts WHERE COALESCE(retweets, retweet_count) IS NOT NULL)"""
READ_POSTS_SQL = """
SELECT seq, "user", text, CAST(trunc(COALESCE(retweets, retweet_count)) AS INTEGER) AS retweets_int
FROM posts WHERE COALESCE(retweets, retweet_count) IS NOT NULL
"""
ALL_POSTS_SQL = f"""
SELECT seq, "user", text, retweets FROM (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY "user" DESC NULLS LAST, seq) AS rn FROM {_GOOD} g) s
WHERE rn = 1
"""
DISTINCT_POSTS_SQL = f"""
SELECT seq, "user", text, retweets FROM (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY seq) AS rn FROM {_GOOD} g) s
WHERE rn = 1
"""
_KW = "['android','Android','galaxy','Galaxy','nexus','Nexus','ios','iOS','iphone','iPhone','ipad','iPad']"
TRENDING_POSTS_SQL = f"""
SELECT row_number() OVER (ORDER BY retweets DESC, text) AS rank, seq, "user", text, retweets
FROM ({ALL_POSTS_SQL}) a
WHERE len(list_filter({_KW}, lambda k: contains(text, k))) > 0
"""
MOST_RETWEETED_SQL = f"""
SELECT seq, "user", text, retweets FROM ({ALL_POSTS_SQL}) a ORDER BY retweets DESC, text LIMIT 1
"""
POSTS_BY_RETWEETS_SQL = f"""
SELECT row_number() OVER (ORDER BY retweets DESC, text) AS rank, seq, "user", text, retweets
FROM ({ALL_POSTS_SQL}) a
"""
POPULAR_POSTS_SQL = f"""
SELECT seq, "user", text, retweets FROM ({ALL_POSTS_SQL}) a WHERE retweets >= 50
"""
KEYWORD_MENTIONS_SQL = f"""
SELECT k.keyword, CAST(COUNT(a.text) AS BIGINT) AS posts, CAST(COALESCE(SUM(a.retweets), 0) AS BIGINT) AS retweets
FROM (SELECT unnest({_KW}) AS keyword) k
LEFT JOIN ({ALL_POSTS_SQL}) a ON contains(a.text, k.keyword)
GROUP BY k.keyword
"""
LENGTH_BUDGET_SQL = """
SELECT seq, CAST(140 - length(text) AS INTEGER) AS remaining,
       CASE WHEN 140 - length(text) >= 15 THEN 'green' WHEN 140 - length(text) >= 0 THEN 'orange' ELSE 'red' END AS colour
FROM posts
"""
WRITE_POSTS_JSON_SQL = f"""SELECT "user", text, retweets FROM ({ALL_POSTS_SQL}) a"""


def main(argv: list[str]) -> int:
    from quarry.session import build_session
    if len(argv) != 1:
        print("usage: python -m quarry.plans.posts <posts.parquet|posts.json>", file=sys.stderr)
        return 2
    spark = build_session(app_name="trending-posts")
    good, _ = split_posts(read_posts_source(spark, argv[0]))
    all_sets = union_by_user(keyed_posts(good))
    for post in ranked(all_sets.where(mentions_any(F.col("text"), KEYWORDS))).orderBy("rank").toLocalIterator():
        print(*post, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
