"""Question-and-answer scoring and clustering over a postings table.

Questions (type 1) are matched with their answers (type 2, by parent id); each
answered question becomes a vector (language index * spread, best answer
score); vectors are clustered with integer k-means seeded by an exact stratified
sample; the report lists each cluster's dominant language, its share, the
cluster size and the median score.

Answers are aggregated per question *before* the join, so the join sees one
row per answered question; a question with a huge number of answers is
combined map-side instead of landing whole in one task.

Run as a job: ``python -m quarry.plans.qa <postings.csv|postings.parquet>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.kmeans import lloyd, with_nearest
from quarry.operators.sizing import materialize
from quarry.operators.ordering import global_row_number, top_k, top_k_per_group
from quarry.sources.tables import SCHEMAS, read_table

# Question tags in index order; a question's language index is its tag's
# 0-based position here, matched exactly.
LANGUAGES = ["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS", "Objective-C",
             "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"]
SPREAD = 50000
PER_LANGUAGE = 3
MAX_ROUNDS = 120
ETA = 20

POSTINGS_SCHEMA = SCHEMAS["postings"]


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless posting lines of 5 or 6 fields; an empty field is null.

    A row missing its type, id or score fails the job when it is read; the
    check is part of the projection, so it costs no extra pass.
    """
    raw = spark.read.schema(POSTINGS_SCHEMA).option("mode", "PERMISSIVE").csv(path)
    bad = F.col("posting_type").isNull() | F.col("id").isNull() | F.col("score").isNull()
    return raw.select(
        F.when(bad, F.raise_error(F.lit("posting without type, id or score"))).otherwise(F.col("posting_type"))
        .cast("int").alias("posting_type"),
        *[F.col(c) for c in POSTINGS_SCHEMA.fieldNames()[1:]])


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Identical repeated rows count once."""
    return postings.dropDuplicates()


def questions(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("posting_type") == 1)


def answers(postings: DataFrame) -> DataFrame:
    return postings.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())


def question_answer_pairs(postings: DataFrame) -> DataFrame:
    """Each question with each of its answers (inner join on the parent id)."""
    p = distinct_postings(postings)
    q = questions(p).select(F.col("id").alias("question_id"), "tag", F.col("score").alias("question_score"))
    a = answers(p).select(F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"),
                          F.col("score").alias("answer_score"))
    return q.join(a, "question_id").select("question_id", "tag", "question_score", "answer_id", "answer_score")


def best_answer_scores(postings: DataFrame) -> DataFrame:
    """Per answered question: its tag, number of answers and best answer score.

    Answers are reduced to one row per question before meeting the questions.
    """
    p = distinct_postings(postings)
    per_question = (answers(p).groupBy(F.col("parent_id").alias("question_id"))
                    .agg(F.count(F.lit(1)).alias("answers"), F.max("score").alias("best_score")))
    q = questions(p).select(F.col("id").alias("question_id"), "tag").dropDuplicates(["question_id"])
    return q.join(per_question, "question_id").select("question_id", "tag", "answers", "best_score")


def acceptance(postings: DataFrame, languages=LANGUAGES) -> DataFrame:
    """Per listed language: questions, answered ones, those whose asker accepted one of their
    answers, and those where that answer also has the question's highest score.

    Answers are combined per question before they meet the questions, and the accepted one is
    looked up by question and answer id, so a question with very many answers gathers nowhere.
    Repeated rows change neither a maximum nor a lookup; only questions are made distinct.
    """
    a = answers(postings).select(F.col("parent_id").alias("id"), F.col("id").alias("accepted_answer"), "score")
    best = a.groupBy("id").agg(F.max("score").alias("best"), F.lit(True).alias("answered"))
    scores = a.groupBy("id", "accepted_answer").agg(F.max("score").alias("score"), F.lit(True).alias("accepted"))
    q = (distinct_postings(questions(postings).where(F.col("tag").isin(languages)))
         .select("id", "accepted_answer", F.col("tag").alias("lang")))
    return (q.join(best, "id", "left").join(scores, ["id", "accepted_answer"], "left").groupBy("lang")
            .agg(F.count(F.lit(1)).alias("questions"), F.count("answered").alias("answered"),
                 F.count("accepted").alias("accepted"), F.count(F.when(F.col("score") == F.col("best"), 1)).alias("agreed")))


def language_index(tag: Column, languages=LANGUAGES) -> Column:
    """0-based position of the tag in the list (exact match), or -1."""
    return (F.array_position(F.array(*[F.lit(t) for t in languages]), tag) - 1).cast("int")


def vectors(postings: DataFrame, languages=LANGUAGES, spread: int = SPREAD) -> DataFrame:
    """One (lang_index * spread, best_score) vector per answered question with a listed tag."""
    best = best_answer_scores(postings).withColumn("lang_index", language_index(F.col("tag"), languages))
    return (best.where(F.col("lang_index") >= 0)
            .select("question_id", "lang_index",
                    (F.col("lang_index").cast("long") * spread).alias("x"), "best_score"))


def id_hash(col: Column) -> Column:
    """Repeatable pseudo-random order key: md5 hex of the id's decimal text."""
    return F.md5(col.cast("string"))


def strata_sample(vecs: DataFrame, per_stratum: int = PER_LANGUAGE) -> DataFrame:
    """Exactly ``per_stratum`` vectors per language (all of them when fewer)."""
    return (top_k_per_group(vecs, ["lang_index"], [id_hash(F.col("question_id")), F.col("question_id")],
                            per_stratum, rank="rank")
            .select("lang_index", F.col("rank").cast("int").alias("rank"), "question_id", "x", "best_score"))


def fit_clusters(vecs: DataFrame, per_stratum: int = PER_LANGUAGE, max_rounds: int = MAX_ROUNDS,
                 eta: float = ETA):
    """Integer k-means from the stratified seeds: (weighted distinct vectors, result)."""
    vecs, _ = materialize(vecs)  # read for the seeds and again for the points
    seeds = strata_sample(vecs, per_stratum).orderBy("lang_index", "rank").select("x", "best_score").collect()
    seeds = [(int(r["x"]), int(r["best_score"])) for r in seeds]
    # Equal vectors collapse into one weighted point, which shrinks every round.
    weighted, _ = materialize(vecs.groupBy("x", "best_score").agg(F.count(F.lit(1)).alias("w")),
                              work_per_row=max(1, len(seeds)))
    result = lloyd(weighted, ["x", "best_score"], seeds, weight="w", integer=True,
                   max_rounds=max_rounds, eta=eta, stop="sum")
    return weighted, result


def cluster_members(vecs: DataFrame, per_stratum: int = PER_LANGUAGE, max_rounds: int = MAX_ROUNDS,
                    eta: float = ETA) -> DataFrame:
    """Every vector with the number of the cluster it belongs to after the fit."""
    _, result = fit_clusters(vecs, per_stratum, max_rounds, eta)
    if not result.centres:
        return vecs.withColumn("centre", F.lit(None).cast("int"))
    return with_nearest(vecs, ["x", "best_score"], result.centres).select(
        "question_id", "lang_index", "x", "best_score", F.col("_near.i").cast("int").alias("centre"))


def cluster_report(vecs: DataFrame, languages=LANGUAGES, per_stratum: int = PER_LANGUAGE,
                   max_rounds: int = MAX_ROUNDS, eta: float = ETA) -> DataFrame:
    """Integer k-means over the vectors, then one summary row per non-empty cluster."""
    spark = vecs.sparkSession
    weighted, result = fit_clusters(vecs, per_stratum, max_rounds, eta)
    if not result.centres:
        return spark.createDataFrame([], "lang string, percent double, size int, median_score int")
    labelled = with_nearest(weighted, ["x", "best_score"], result.centres).select(
        F.col("_near.i").alias("centre"), "x", "best_score", "w")
    sizes = labelled.groupBy("centre").agg(F.sum("w").alias("size"))
    lang = (labelled.groupBy("centre", (F.col("x") / F.lit(SPREAD)).cast("int").alias("li"))
            .agg(F.sum("w").alias("cnt"))
            .groupBy("centre").agg(F.max(F.struct(F.col("cnt"), -F.col("li"))).alias("top"))
            .select("centre", (-F.col("top.col2")).alias("li"), F.col("top.cnt").alias("cnt")))
    scores = labelled.groupBy("centre", "best_score").agg(F.sum("w").alias("cnt"))
    cum = Window.partitionBy("centre").orderBy("best_score").rowsBetween(Window.unboundedPreceding, 0)
    scored = (scores.withColumn("hi_pos", F.sum("cnt").over(cum))
              .withColumn("lo_pos", F.col("hi_pos") - F.col("cnt"))
              .join(sizes, "centre"))
    lo_idx = F.floor((F.col("size") - 1) / 2)
    hi_idx = F.floor(F.col("size") / 2)
    medians = (scored.groupBy("centre")
               .agg(F.max(F.when((F.col("lo_pos") <= lo_idx) & (lo_idx < F.col("hi_pos")), F.col("best_score")))
                    .cast("long").alias("m_lo"),
                    F.max(F.when((F.col("lo_pos") <= hi_idx) & (hi_idx < F.col("hi_pos")), F.col("best_score")))
                    .cast("long").alias("m_hi")))
    names = F.array(*[F.lit(t) for t in languages])
    return (sizes.join(lang, "centre").join(medians, "centre")
            .select("centre",
                    F.element_at(names, F.col("li") + 1).alias("lang"),
                    (F.col("cnt") * 100.0 / F.col("size")).alias("percent"),
                    F.col("size").cast("int").alias("size"),
                    F.expr("(m_lo + m_hi) div 2").cast("int").alias("median_score"))
            .orderBy("median_score", "centre")
            .drop("centre"))


def format_report(report: DataFrame) -> DataFrame:
    """Fixed-width text lines: median score, language, percent, questions."""
    return report.select(F.format_string("%7d  %-13s %6.1f%%  %9d", "median_score", "lang", "percent", "size")
                         .alias("value"))


# ---------------------------------------------------------------- jobs

def question_answers(spark: SparkSession, base: str) -> DataFrame:
    return question_answer_pairs(read_table(spark, base, "postings"))


def best_answer_score(spark: SparkSession, base: str) -> DataFrame:
    return best_answer_scores(read_table(spark, base, "postings"))


def qa_vectors(spark: SparkSession, base: str) -> DataFrame:
    return vectors(read_table(spark, base, "postings"))


def language_strata_sample(spark: SparkSession, base: str) -> DataFrame:
    return strata_sample(vectors(read_table(spark, base, "postings")))


def qa_clustering(spark: SparkSession, base: str) -> DataFrame:
    return cluster_report(vectors(read_table(spark, base, "postings")))


def qa_cluster_members(spark: SparkSession, base: str) -> DataFrame:
    return cluster_members(vectors(read_table(spark, base, "postings")))


def unanswered_questions(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "postings")
    answered = answers(p).select(F.col("parent_id").alias("question_id"))
    q = questions(p).select(F.col("id").alias("question_id"), "tag", "score").dropDuplicates()
    return q.join(answered, "question_id", "left_anti")


def accepted_answers(spark: SparkSession, base: str) -> DataFrame:
    """How often askers accept the answer that readers score highest, per language."""
    return acceptance(read_table(spark, base, "postings"))


def lowest_scores(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    p = distinct_postings(read_table(spark, base, "postings"))
    best = top_k(p.select("score"), [F.col("score")], k)
    return best.select(F.row_number().over(Window.orderBy("score")).cast("int").alias("rank"), "score")


def postings_by_score(spark: SparkSession, base: str) -> DataFrame:
    p = distinct_postings(read_table(spark, base, "postings")).select("id", "posting_type", "score")
    ranked = global_row_number(p, [F.col("score").desc(), F.col("id"), F.col("posting_type")])
    return ranked.select("rank", "id", "posting_type", "score")


# DuckDB statements over a view named postings.
_DISTINCT = "(SELECT DISTINCT * FROM postings)"
QUESTION_ANSWERS_SQL = f"""
SELECT q.id AS question_id, q.tag, q.score AS question_score, a.id AS answer_id, a.score AS answer_score
FROM {_DISTINCT} q JOIN {_DISTINCT} a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2 AND a.parent_id IS NOT NULL
"""
BEST_ANSWER_SCORE_SQL = f"""
SELECT q.id AS question_id, q.tag, CAST(COUNT(*) AS BIGINT) AS answers, MAX(a.score) AS best_score
FROM (SELECT DISTINCT id, tag FROM postings WHERE posting_type = 1) q
JOIN {_DISTINCT} a ON a.parent_id = q.id
WHERE a.posting_type = 2
GROUP BY q.id, q.tag
"""
QA_VECTORS_SQL = f"""
SELECT question_id, CAST(li AS INTEGER) AS lang_index, CAST(li AS BIGINT) * 50000 AS x, best_score
FROM (SELECT question_id, best_score,
             list_position(['JavaScript','Java','PHP','Python','C#','C++','Ruby','CSS','Objective-C',
                            'Perl','Scala','Haskell','MATLAB','Clojure','Groovy'], tag) - 1 AS li
      FROM ({BEST_ANSWER_SCORE_SQL}) b) v
WHERE li >= 0
"""
LANGUAGE_STRATA_SAMPLE_SQL = f"""
SELECT lang_index, CAST(rank AS INTEGER) AS rank, question_id, x, best_score FROM (
  SELECT *, row_number() OVER (PARTITION BY lang_index ORDER BY md5(CAST(question_id AS VARCHAR)), question_id) AS rank
  FROM ({QA_VECTORS_SQL}) v) s
WHERE rank <= 3
"""
UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT id AS question_id, tag, score FROM postings
WHERE posting_type = 1
  AND id NOT IN (SELECT parent_id FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL)
"""
ACCEPTED_ANSWERS_SQL = f"""
WITH a AS (SELECT * FROM {_DISTINCT} p WHERE posting_type = 2 AND parent_id IS NOT NULL),
q AS (SELECT tag, EXISTS (SELECT 1 FROM a WHERE a.parent_id = p.id) AS answered,
             (SELECT max(score) FROM a WHERE a.parent_id = p.id AND a.id = p.accepted_answer) AS chosen,
             (SELECT max(score) FROM a WHERE a.parent_id = p.id) AS best
      FROM {_DISTINCT} p WHERE posting_type = 1)
SELECT tag AS lang, count(*) AS questions, count(*) FILTER (answered) AS answered, count(chosen) AS accepted,
       count(*) FILTER (chosen = best) AS agreed
FROM q WHERE tag IN ('JavaScript','Java','PHP','Python','C#','C++','Ruby','CSS','Objective-C',
                     'Perl','Scala','Haskell','MATLAB','Clojure','Groovy')
GROUP BY tag
"""
LOWEST_SCORES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score) AS INTEGER) AS rank, score
FROM (SELECT score FROM {_DISTINCT} p ORDER BY score LIMIT 100) s
"""
POSTINGS_BY_SCORE_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, id, posting_type) AS rank, id, posting_type, score
FROM {_DISTINCT} p
"""


def main(argv: list[str]) -> int:
    from quarry.session import build_session
    if len(argv) != 1:
        print("usage: python -m quarry.plans.qa <postings.csv|postings.parquet>", file=sys.stderr)
        return 2
    spark = build_session(app_name="qa-clustering")
    path = argv[0]
    raw = read_postings_csv(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path)
    for row in format_report(cluster_report(vectors(raw))).collect():
        print(row["value"])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
