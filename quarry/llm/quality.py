"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Two fixed rules reject very short and very repetitive texts. Further rules each
compare one statistic with a cutoff. The cutoffs come from labelled documents, per
language: going from lax to strict, a cutoff is admissible while an exact binomial
test shows that it rejects at most :data:`RISK` of the good documents. The error
probability :data:`ERROR` holds for all rules and languages together: it is divided
among them (Bonferroni), and testing in a fixed order that stops at the first failure
needs no correction among cutoffs. Languages with few labels share their cutoffs: for them
the bound holds over all their good documents together, not for each language.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.sources.tables import read_table
from quarry.worker import ship_module

MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 20, 30, 8
#: Largest share of good documents that one rule may reject, and the probability that any rule exceeds it.
RISK, ERROR = 0.01, 0.05
#: Languages with fewer good labelled documents are taken together, under this name.
FEW_LABELS, POOLED = 1_000, "*"
#: Bad documents that a stricter cutoff must add for each good one it costs.
WORTH = 10

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words")

#: Each rule's statistic, rejected above the cutoff, and its cutoffs from lax to strict.
#: They are fixed beforehand, so that choosing among them needs no labels.
RULES = {
    "symbols": (lambda m: m("n_symbols") / m("n_words"), (2.0, 1.0, 0.5, 0.25, 0.1)),
    "capitals": (lambda m: m("n_capital_words") / m("n_words"), (0.9, 0.7, 0.5, 0.3)),
    "repeated_lines": (lambda m: m("n_dup_lines") / m("n_lines"), (0.8, 0.6, 0.4, 0.3, 0.2)),
    "repeated_words": (lambda m: m("n_repeat_words") / m("n_words"), (0.25, 0.2, 0.15, 0.1)),
    "long_words": (lambda m: m("word_chars") / m("n_words"), (20.0, 15.0, 12.0, 10.0, 8.0)),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The :data:`MEASURES` of a text; all 0 for null.

    Words end at ASCII white space only. Repeated words are those inside windows of
    :data:`WINDOW` words that occur more than once, first occurrences included.
    Repeated lines hold a word and equal an earlier line.
    """
    if not text:
        return (0,) * len(MEASURES)
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + WINDOW - max(at, covered)
                covered = at + WINDOW
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), sum(map(str.isupper, words)))


def measures(text: Column) -> Column:
    """A struct of the :data:`MEASURES` of a text.

    A plain function of rows gets about a hundred texts at once, so neither Spark nor its
    Python workers ever hold the ten thousand texts of an Arrow batch."""
    ship_module(__name__)
    measured = F.udf(measure, ", ".join(f"{name} long" for name in MEASURES), useArrow=False)
    return measured.asNondeterministic()(text)  # so that filters on the measures don't run it again


def base_failed(m) -> Column:
    return (m("n_words") < MIN_WORDS) | (100 * m("n_repeat_words") > MAX_REPEAT_PERCENT * m("n_words"))


def rejects_few(rejected: int, good: int, risk: float, error: float) -> bool:
    """Exact binomial test: were the true share of rejected good documents ``risk`` or
    more, so few rejections among ``good`` would have at most the probability ``error``."""
    log = lambda k: (math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                     + k * math.log(risk) + (good - k) * math.log1p(-risk))
    return rejected < good * risk and math.fsum(math.exp(log(k)) for k in range(rejected + 1)) <= error


def choose_cutoff(steps: list[tuple[float, int, int]], good: int, risk: float, error: float) -> float | None:
    """Of the admissible cutoffs, the one most worth its losses; the laxest of equal ones.

    ``steps`` holds (cutoff, good rejected, bad rejected) from lax to strict."""
    best, most = None, 0
    for cutoff, lost, caught in steps:
        if not rejects_few(lost, good, risk, error):
            break
        if caught - WORTH * lost > most:
            best, most = cutoff, caught - WORTH * lost
    return best


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per language, and one for all with few labels: ``stratum`` and a nullable cutoff for every rule.

    ``measured`` has ``doc_id``, ``lang`` (null is a stratum of its own, named by the
    empty string) and the struct ``m``; ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad, null ignored). A document counts once, as bad if its labels differ. One
    aggregation counts what each cutoff would reject; only strata with enough good
    documents for any cutoff reach the driver.
    """
    m = lambda name: F.col(f"m.{name}")
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    counts = [F.count(F.when(which & (value(m) > cutoff), 1)).alias(f"{rule}_{k}_{name}")
              for rule, (value, cutoffs) in RULES.items() for k, cutoff in enumerate(cutoffs)
              for name, which in (("good", good), ("bad", bad))]
    least = math.log(error) / math.log1p(-risk)
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    languages = (measured.where(~base_failed(m)).join(labels, "doc_id").dropDuplicates(["doc_id"])
                 .groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(F.count(F.when(good, 1)).alias("good"), *counts))
    own = F.when(F.col("good") >= FEW_LABELS, F.col("lang")).otherwise(POOLED)
    strata = (languages.groupBy(own.alias("stratum")).agg(*[F.sum(c).alias(c) for c in languages.columns[1:]])
              .where(F.col("good") >= least).collect())
    share = error / max(1, len(strata) * len(RULES))
    rows = [(row["stratum"], *(choose_cutoff(
        [(cutoff, row[f"{rule}_{k}_good"], row[f"{rule}_{k}_bad"]) for k, cutoff in enumerate(cutoffs)],
        row["good"], risk, share) for rule, (_, cutoffs) in RULES.items())) for row in strata]
    schema = "stratum string, " + ", ".join(f"{rule} double" for rule in RULES)
    return measured.sparkSession.createDataFrame(rows, schema)


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``lang`` and the measures ``m``.

    ``cutoffs`` is broadcast: it has a row only for each language with many labels, and one for the others."""
    m = lambda name: F.col(f"m.{name}")
    chosen = F.broadcast(cutoffs.select(F.struct("*").alias("_cut")))
    over = [F.coalesce(value(m) > F.col(f"_cut.{rule}"), F.lit(False)) for rule, (value, _) in RULES.items()]
    failed = F.lit(False)
    for rejected in over:
        failed = failed | rejected
    own = F.broadcast(cutoffs.select(F.col("stratum").alias("_own")))
    return (measured.join(own, F.coalesce("lang", F.lit("")) == F.col("_own"), "left")
            .join(chosen, F.coalesce("_own", F.lit(POOLED)) == F.col("_cut.stratum"), "left").drop("_own")
            .withColumn("base_failed", base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & ~failed).drop("_cut"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns.

    Texts are measured twice, for the cutoffs and for the decision, rather than shuffled.
    """
    measured = docs.select("doc_id", "lang", measures(F.col("text")).alias("m"))
    cutoffs = learn_cutoffs(measured, labels)
    judged = judge(docs.select("lang", measures(F.col("text")).alias("m"), F.struct("*").alias("document")), cutoffs)
    return judged.where("kept").select("document.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether it is fit for training."""
    docs = read_table(spark, base, "documents")
    measured = stored(docs.select("doc_id", "lang", measures(F.col("text")).alias("m")), "measures")
    judged = judge(measured, learn_cutoffs(measured, read_table(spark, base, "labels")))
    return judged.select("doc_id", *[F.col(f"m.{name}").alias(name) for name in MEASURES[:5]], "base_failed", "kept")
