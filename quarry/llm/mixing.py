"""Mixing sources to target weights.

Documents form a tree of domains, languages and sources. A budget of tokens is divided
from the root down in proportion to the weights of siblings. A branch that cannot use
its share, even with its documents repeated, leaves the rest to its siblings; only what
a whole branch lacks reaches the branches beside it. Each source then supplies whole
passes (epochs) over its documents and the beginning of one more pass, in an order that
is shuffled anew for every epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
#: An epoch's order is counted in 4096 slices, by the upper 12 bits of a document's place.
SLICE_BITS = 52


@dataclass(frozen=True)
class Mixture:
    """``weights`` holds per level the weight of a value among its siblings, 1 if absent;
    0 leaves it out. ``share`` is the budget as a share of all tokens, ``epochs`` how often
    a document may be used, ``seed`` fixes the order."""

    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    domains: dict[str, str] = field(default_factory=dict)
    other_domain: str = "curated"
    share: float = 1.0
    epochs: int = 4
    seed: int = 1


#: The bulk crawl is toned down, curated sources and the smaller languages are raised.
TRAINING_MIXTURE = Mixture(
    weights={"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}},
    domains={"src0": "crawl"})


def estimated_tokens(text: Column) -> Column:
    """Four bytes a token, at least one; a cheap measure for weighing sources."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def _value(table: dict[str, object], key: Column, default: object) -> Column:
    found = F.lit(default)
    for name, value in table.items():
        found = F.when(key == name, F.lit(value)).otherwise(found)
    return found


def leaf_columns(mixture: Mixture) -> list[Column]:
    """The three levels of a document's leaf. A null language or source is a value of its own."""
    source, lang = F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit(""))
    return [_value(mixture.domains, source, mixture.other_domain).alias("_domain"), lang.alias("_lang"), source.alias("_source")]


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``budget`` to a table of leaves with the tokens each of them has.

    At every level the parent's budget fills its children like connected vessels: each
    gets its weight times a common level, but no more than it can hold. With children
    ordered by what they hold per weight, the level is the highest that follows from
    taking any first few of them as full. Leaves below a weight of 0 get nothing and hold nothing.
    """
    names = [f"_{level}" for level in LEVELS]
    used = [_value(mixture.weights.get(level, {}), F.col(name), 1.0) > 0 for level, name in zip(LEVELS, names)]
    room = leaves.where(used[0] & used[1] & used[2]).withColumn("room", F.col("tokens") * mixture.epochs)
    parents = leaves.agg((F.sum("tokens") * mixture.share).alias("budget"))
    for depth, level in enumerate(LEVELS, 1):
        path, above = names[:depth], names[:depth - 1]
        children = (room.groupBy(*path).agg(F.sum("room").alias("room"))
                    .withColumn("weight", _value(mixture.weights.get(level, {}), F.col(f"_{level}"), 1.0).cast("double"))
                    .where("weight > 0"))
        children = children.join(parents, above) if above else children.crossJoin(F.broadcast(parents))
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), *path)
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        parents = (children.withColumn("level", (F.col("budget") - full) / open_weight)
                   .withColumn("level", F.max("level").over(Window.partitionBy(*above)))
                   .select(*path, F.least(F.col("room").cast("double"), F.col("weight") * F.col("level")).alias("budget")))
    return leaves.join(parents, names)


def _order(mixture: Mixture, epoch: Column) -> Column:
    return F.xxhash64("doc_id", epoch, F.lit(mixture.seed))


def last_of_prefix(docs: DataFrame, budgets: DataFrame, mixture: Mixture) -> DataFrame:
    """Per leaf: ``passes``, its whole epochs, and where the budget ends in the next epoch's
    order: documents placed before ``slice_start`` or up to ``last`` still fit.

    A document fits if at least half of it does. The order is counted in equal slices
    first; only the slice in which the budget ends is sorted, so a leaf may hold any
    share of the rows.
    """
    names = [f"_{level}" for level in LEVELS]
    passes = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    plan = budgets.select(*names, passes.alias("passes"), (F.col("budget") - passes * F.col("tokens")).alias("rest"))
    placed = (docs.join(plan, names).withColumn("place", _order(mixture, F.col("passes")))
              .withColumn("slice", F.shiftright("place", SLICE_BITS)))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("size"), F.first("rest").alias("rest"))
            .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where("before <= rest and rest < before + size").select(*names, "slice", "before"))
    inside = placed.join(ends, [*names, "slice"]).groupBy(*names, "place").agg(
        F.sum("n_tokens").alias("size"), F.first("before").alias("before"), F.first("rest").alias("rest"))
    so_far = F.sum("size").over(Window.partitionBy(*names).orderBy("place"))
    last = (inside.withColumn("middle", F.col("before") + so_far - F.col("size") / 2).where("middle <= rest")
            .groupBy(*names).agg(F.max("place").alias("last")))
    return (plan.join(ends.select(*names, F.shiftleft("slice", SLICE_BITS).alias("slice_start")), names, "left")
            .join(last, names, "left").select(*names, "passes", "slice_start", "last"))


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, each once per epoch it is used in.

    Adds ``domain``, ``n_tokens`` and ``epoch`` (from 0), replacing columns of these names.
    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Rows that repeat a document id
    are chosen together. An empty table gives an empty mixture.
    """
    keys = [f"_{level}" for level in LEVELS]
    slim = stored(docs.select("doc_id", *leaf_columns(mixture), estimated_tokens(F.col("text")).alias("n_tokens")), "sizes")
    leaves = slim.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"))
    plan = stored(last_of_prefix(slim, leaf_budgets(leaves, mixture), mixture), "plan")
    others = [c for c in docs.columns if c.lower() not in ("domain", "n_tokens", "epoch")]
    chosen = docs.select(*others, *leaf_columns(mixture), estimated_tokens(F.col("text")).alias("n_tokens")).join(
        plan.select(*keys, F.struct("passes", "slice_start", "last").alias("_plan")), keys)
    place = _order(mixture, F.col("_plan.passes"))
    fits = F.coalesce(place < F.col("_plan.slice_start"), F.lit(False)) | F.coalesce(place <= F.col("_plan.last"), F.lit(False))
    uses = F.col("_plan.passes") + fits.cast("int")
    return (chosen.withColumn("_uses", uses).where("_uses > 0")
            .select(*others, F.col("_domain").alias("domain"), "n_tokens", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)).alias("epoch")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The training mixture with the columns of ``docs`` only; repeated documents are repeated rows."""
    return mix(docs, TRAINING_MIXTURE).select(*docs.columns)


def training_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Which documents the training mixture uses, and in which epochs."""
    return mix(read_table(spark, base, "documents"), TRAINING_MIXTURE).select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch")
