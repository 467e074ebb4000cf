"""Near-duplicate documents by Order MinHash and alignment.

A text is a sequence of shingles of :data:`SHINGLE` words, each labelled with how often
it has occurred before, so that no label repeats. A sketch hashes all labels, picks the
:data:`PICKS` with the smallest hashes and keeps them in text order. Two texts share a
sketch more often the fewer edits lie between them, whereas moved passages change it.
Texts that share one of :data:`SKETCHES` sketches are compared first. A pair is
linked if aligning the two shingle sequences matches at least :data:`SIMILARITY` of all
their shingles. All links together form the classes.

Texts with the same sketch form a bucket, which may be very large, so its pairs are not
all compared. In each round up to :data:`LEADERS` texts of a bucket lead: they are compared
with the members that are not yet in their class, and leave. Texts that were linked in the
round before lead first, as the original of many copies is found by any of them. A bucket
is settled when one class remains or when a round has linked none of its texts.

This joins large groups of copies cheaply but may miss links, so an exact search for links
between the classes follows. Two texts that are alike differ in few shingles. With the
shingles of both in one common order, they share one among the first fifth or so. The
order starts with the rarest, so few other texts meet there. All texts' shingles are counted for
it, in a fixed number of counters; shingles that share a counter only look less rare.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.components import connected_components
from quarry.sources.tables import read_table
from quarry.worker import ship_module

SHINGLE, SIMILARITY = 5, 0.8
SKETCHES, PICKS = 24, 6
#: Texts of so few shingles also get sketches of two picks, as six may be all they have.
SHORT, SHORT_PICKS = 12, 2
LEADERS = 4
#: Counters of shingles, and how many of them are summed together; any number gives the same links.
COUNTERS, SLICE = 2 ** 20, 2 ** 14
#: Tables of up to so many ids, 16 MB, are broadcast.
BROADCAST_IDS = 2_000_000
#: Hashes that are computed at once.
HASHES = 2 ** 22

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(5).integers(1, 2 ** 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def labelled_shingles(text: str) -> np.ndarray:
    """A distinct number for every shingle of a text, in order. Case and punctuation do
    not matter; a text of fewer than :data:`SHINGLE` words is one shingle."""
    words = WORD.findall(text.lower())
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(SHINGLE, len(codes))
    shingles = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for k in range(size):
        shingles = mixed(shingles + codes[k:len(codes) - size + 1 + k])
    order = np.argsort(shingles, kind="stable")
    same = np.flatnonzero(shingles[order][1:] == shingles[order][:-1]) + 1
    if len(same):
        run = np.arange(len(order))
        starts = run.copy()
        starts[same] = 0
        times = np.zeros(len(order), dtype=np.uint64)
        times[order] = (run - np.maximum.accumulate(starts)).astype(np.uint64)
        shingles = mixed(shingles + times * MIX)
    return shingles


def sketch(labels: np.ndarray) -> list[int]:
    """The sketches of a text's labelled shingles as signed 64-bit keys; none without shingles."""
    keys = []
    step = max(1, HASHES // max(len(labels), 1))  # a very long text is hashed a few times at once
    for family, picks in enumerate((PICKS, SHORT_PICKS)[:1 + (len(labels) <= SHORT)]):
        if not len(labels):
            break
        picks = min(picks, len(labels))
        for start in range(0, SKETCHES, step):
            factors = FACTORS[start:start + step]
            hashes = labels[None, :] * factors[:, None]
            places = np.sort(np.argpartition(hashes, picks - 1, axis=1)[:, :picks], axis=1)
            key = factors + np.uint64(family)
            for k in range(picks):
                key = mixed(key + labels[places[:, k]])
            keys += key.view(np.int64).tolist()
    return keys


def counter_of(labels: np.ndarray) -> np.ndarray:
    return (labels >> np.uint64(20)) % np.uint64(COUNTERS)


def rarest(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first labels in order of rarity, as many as hold one of every similar text's own.

    A similar text has at least :data:`SIMILARITY` of the labels, so it lacks at most the rest.
    """
    if not len(labels):
        return labels.view(np.int64)
    count = np.minimum(counts[counter_of(labels)], 2 ** 24 - 1).astype(np.uint64)
    place = (count << np.uint64(40)) | (labels >> np.uint64(24))
    lacking = int((1 - SIMILARITY) * len(labels) + 1e-9)
    first = np.flatnonzero(place <= np.partition(place, lacking)[lacking])
    return labels[first[np.argsort(place[first])]].view(np.int64)


def longest_rise(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if (np.diff(places) > 0).all():
        return len(places)
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the best alignment of two labelled sequences matches enough of their union.

    As labels are distinct, the best alignment is the longest run of common labels that
    rises in both. A passing alignment has few unmatched labels, so it stays within a
    band around the diagonal; matches outside are dropped first.
    """
    needed = similarity * (len(a) + len(b)) / (1 + similarity) - 1e-9
    if not needed > 0 or min(len(a), len(b)) < needed:
        return False
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at_a - at_b) <= len(a) + len(b) - 2 * needed
    at_a, at_b = at_a[inside], at_b[inside]
    return len(at_a) >= needed and longest_rise(at_b[np.argsort(at_a)]) >= needed


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, counter_of(labelled_shingles(text.as_py())), 1)
    if counts.any():
        yield _slices(dict(enumerate(counts.reshape(-1, SLICE))))


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            sums[number] = sums.get(number, 0) + np.frombuffer(counts.as_py(), dtype="<u4").astype(np.int64)
    if sums:
        yield _slices(sums)


def _slices(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [np.minimum(part, 2 ** 32 - 1).astype("<u4").tobytes() for part in counts.values()]
    return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array(packed, pa.binary())], names=["slice", "counts"])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often the labelled shingles of each counter occur in all texts.

    Tasks send their counters in slices, which are summed apart from each other."""
    ship_module(__name__)
    schema, total = "slice int, counts binary", np.zeros((COUNTERS // SLICE, SLICE), dtype="<u4")
    counted = docs.select("text").where("text is not null").mapInArrow(_count_shingles, schema)
    for row in counted.repartition("slice").mapInArrow(_sum_slices, schema).collect():
        total[row["slice"]] = np.frombuffer(row["counts"], dtype="<u4")
    return total.ravel()


def search_keys(text: Column, counts: np.ndarray) -> Column:
    """A text's bucket keys (``sketches``), number of shingles (``size``) and rarest shingles (``rare``)."""
    ship_module(__name__)

    @F.pandas_udf("sketches array<long>, size int, rare array<long>")
    def keys(texts: pd.Series) -> pd.DataFrame:
        rows = [(sketch(labels), len(labels), rarest(labels, counts))
                for labels in (labelled_shingles(text or "") for text in texts)]
        return pd.DataFrame(rows, columns=["sketches", "size", "rare"])

    return keys(text)


def packed_shingles(text: Column) -> Column:
    """The labelled shingles of a text, shortened to 32 bits each, as a binary."""
    ship_module(__name__)
    pack = lambda text: (labelled_shingles(text) >> np.uint64(32)).astype("<u4").tobytes()
    return F.pandas_udf(lambda texts: texts.map(pack), "binary")(text)


def alike(left: Column, right: Column) -> Column:
    """Whether the texts of two columns of :func:`packed_shingles` align."""
    ship_module(__name__)

    @F.pandas_udf("boolean")
    def compare(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        read = lambda packed: np.frombuffer(packed, dtype="<u4")
        return pd.Series([aligned(read(a), read(b)) for a, b in zip(lefts, rights)], dtype=bool)

    return compare(left, right)


def _with_leaders(members: DataFrame) -> DataFrame:
    """Add ``leaders``, with their classes, to the members of buckets that are not settled.

    A bucket's ids are dealt into as many hands as there are leaders. The least of each leads,
    or the least that was linked in the last round. Members that have ``led`` leave."""
    hand = F.pmod(F.xxhash64("id"), F.lit(LEADERS))
    least = [F.min(F.when(~F.col("led") & (hand == k), F.struct((~F.col("linked")).alias("later"), "id", "class"))) for k in range(LEADERS)]
    left = F.when(~F.col("led"), F.col("class"))
    open_buckets = (members.groupBy("key").agg(F.array_compact(F.array(*least)).alias("leaders"), F.min(left).alias("low"),
                                               F.max(left).alias("high"), F.max("linked").alias("linked"))
                    .where("linked and low < high").select("key", "leaders"))
    return members.where("not led").select("key", "id", "class").join(open_buckets, "key")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Leaders and the other members of their buckets, with their classes ``a`` and ``b`` where these differ."""
    apart = F.filter("leaders", lambda leader: leader["class"] != F.col("class"))
    return (members.select("id", "class", F.explode(apart).alias("leader"))
            .select(F.greatest("id", "leader.id").alias("id"), F.least("id", "leader.id").alias("other"),
                    F.greatest("class", "leader.class").alias("a"), F.least("class", "leader.class").alias("b")).distinct())


def _rare_pairs(unique: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of texts in different classes, ``a`` and ``b``, that may be alike by their rarest shingles.

    Up to the first shingle that two texts share, all are unmatched; enough must be left in both."""
    same = Window.partitionBy("key")
    rows = (unique.join(_beside(classes), F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("class"), "keys.size", F.posexplode("keys.rare").alias("rank", "key"))
            .select("key", "id", "class", (F.shiftleft(F.col("size").cast("long"), 32) + F.col("size") - F.col("rank")).alias("sizes"))
            .withColumns({"low": F.min("class").over(same), "high": F.max("class").over(same)})
            .where("low < high").select("key", "id", "class", F.shiftright("sizes", 32).alias("size"), F.expr("sizes & 4294967295").alias("left")))
    rows = stored(rows, "rare")
    others = rows.toDF("key", "other", "other_class", "other_size", "other_left")
    enough = F.least("left", "other_left") >= SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) - 1e-6
    return (rows.join(others, "key").where((F.col("class") > F.col("other_class")) & enough)
            .select("id", "other", F.col("class").alias("a"), F.col("other_class").alias("b")).distinct())


def _links(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs whose texts are alike."""
    others = shingles.select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles"))
    return (pairs.join(shingles, "id").join(others, "other")
            .where(alike(F.col("shingles"), F.col("other_shingles"))).select("id", "other", "a", "b"))


def _merged(classes: DataFrame, joined: DataFrame) -> DataFrame:
    """``classes`` after those in ``joined`` have become part of others."""
    renamed = classes.join(joined.toDF("component", "least"), "component", "left")
    return stored(joined.union(renamed.select("node", F.coalesce("least", "component"))), "classes")


def _settle(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all texts in ``members`` that were found to belong to another's class."""
    members = members.withColumn("led", F.lit(False)).withColumn("linked", F.lit(True))
    classes = members.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    while True:
        members = stored(_with_leaders(members), "buckets")
        links = stored(_links(_leader_pairs(members), shingles), "links")
        if links.isEmpty():
            return classes
        joined = connected_components(links.select("a", "b"))
        classes = _merged(classes, joined)
        linked = links.select(F.explode(F.array("id", "other")).alias("found")).distinct()
        leads = F.exists("leaders", lambda leader: leader.id == F.col("id"))
        members = (members.withColumn("led", leads).join(joined, F.col("class") == F.col("node"), "left")
                   .join(linked, F.col("id") == F.col("found"), "left")
                   .select("key", "id", F.coalesce("component", "class").alias("class"), "led", F.col("found").isNotNull().alias("linked"))
                   .where("linked or not led"))


def _repeated(rows: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs more than once."""
    return rows.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "key")


def _beside(ids: DataFrame) -> DataFrame:
    """A stored table of ids for a join with texts or their keys.

    A bounded number of ids is broadcast, so that the texts are not shuffled to find them."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _repeated_ids(rows: DataFrame) -> DataFrame:
    """Each ``doc_id`` that several rows have."""
    return stored(rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated")


def _once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row for every ``doc_id``. Only rows with one of the ``repeated`` ids are shuffled."""
    if repeated.isEmpty():
        return rows
    repeated = _beside(repeated)
    several = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.join(repeated, "doc_id", "left_anti").select(*rows.columns).unionByName(several.select(*rows.columns))


def _shingles_of(docs: DataFrame, ids: DataFrame, repeated: DataFrame) -> DataFrame:
    """``id`` and packed ``shingles`` of the documents in ``ids``."""
    ids = stored(ids.toDF("doc_id").distinct(), "ids")
    texts = _once(docs.where("text is not null").join(_beside(ids), "doc_id", "left_semi"), repeated)
    return stored(texts.select(F.col("doc_id").alias("id"), packed_shingles(F.col("text")).alias("shingles")), "shingles")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among a document's exact and near copies.

    One row for every row of ``docs`` (columns ``doc_id`` and ``text``). Equal texts are
    copies, empty ones too. A document with a null text is its own class.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"),
                                  search_keys(F.col("text"), shingle_counts(docs)).alias("keys")), "sketches")
    repeated = _repeated_ids(sketched)
    texts = sketched.where("digest is not null and doc_id is not null")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = stored(texts.select("doc_id").distinct().join(first, F.col("doc_id") == F.col("id"), "left_anti"), "copies")
    unique = _once(texts.select("doc_id", "keys").join(_beside(copies), "doc_id", "left_anti"), repeated).withColumnRenamed("doc_id", "id")
    members = stored(_repeated(unique.select(F.explode("keys.sketches").alias("key"), "id"))
                     .withColumn("class", F.col("id")), "buckets")
    classes = _settle(members, _shingles_of(docs, members.select("id"), repeated))
    pairs = stored(_rare_pairs(unique, classes), "pairs")
    links = stored(_links(pairs, _shingles_of(docs, pairs.select(F.explode(F.array("id", "other"))), repeated)), "links")
    if not links.isEmpty():
        classes = _merged(classes, connected_components(links.select("a", "b")))
    return (sketched.select("doc_id", "digest").join(first, "digest", "left")
            .join(classes, F.col("id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "id", "doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the least of their class, with all columns.

    Of rows with the same id one stays.
    """
    classes = stored(duplicate_classes(docs), "classes")
    copies = stored(classes.where("doc_id != class_id").select("doc_id").distinct(), "copies")
    return _once(docs.join(_beside(copies), "doc_id", "left_anti").select(*docs.columns), _repeated_ids(classes))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to."""
    return duplicate_classes(read_table(spark, base, "documents"))
