"""Table operators against brute force on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import mixing, near_duplicates, vector_search, web_archive
from quarry.llm.components import connected_components
from quarry.session import scratch_path


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 0) for k in range(1, 21)} | {(k, 100) for k in range(101, 130)}


def test_near_duplicates(spark):
    words = lambda seed, n=200: [f"w{random.Random(seed * 1000 + k).randint(0, 10 ** 6)}" for k in range(n)]
    rows = [(0, None), (1, None), (2, ""), (3, ""), (4, "!?"), (5, "one"), (6, "One.")]
    for group in range(5):
        base = words(group)
        rows.append((10 * group + 10, " ".join(base)))
        rows += [(10 * group + 10 + k, " ".join([*base[:30 * k], "new", *base[30 * k + 1:]])) for k in range(1, 5)]
    shared = words(99, 60)
    rows += [(100 + k, " ".join([*words(200 + k, 100), *shared])) for k in range(20)]
    expected = {i: i for i, _ in rows} | {3: 2, 6: 5} | {i: i - i % 10 for i, _ in rows if 10 <= i < 60}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(1)).withColumn("key", F.lit(2))
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == expected
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_copies_that_are_alike_only_by_their_original(spark):
    original = [f"w{k}" for k in range(100)]
    rows = [(5000, " ".join(original))]
    for copy in range(1000):
        places = random.Random(copy).sample(range(5, 95), 2)
        rows.append((copy, " ".join(f"new{copy}" if k in places else word for k, word in enumerate(original))))
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in classes.collect()} == {0}


def test_links_that_no_bucket_holds(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "sketch", lambda labels: [])
    rows = [(10 * group + k, " ".join("new" if k and word == 40 * k else f"w{group}x{word}" for word in range(100)))
            for group in range(5) for k in range(3)]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i - i % 10 for i, _ in rows}


def test_every_link_between_a_few_hundred_texts(spark):
    """Texts made up for the test: random edits of a few originals, compared pair by pair."""
    rng = random.Random(11)
    texts = []
    for group in range(12):
        text = [f"g{group}w{k}" for k in range(rng.randint(6, 90))]
        for _ in range(25):
            texts.append(text)
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                place = rng.randrange(len(text))
                text[place:place + rng.randint(0, 2)] = [f"n{rng.randrange(9)}"] * rng.randint(0, 2)
    labels = [near_duplicates.labelled_shingles(" ".join(text)) for text in texts]
    least = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = i // 25 == j // 25 and (texts[i] == texts[j] or near_duplicates.aligned(labels[i], labels[j]))
            if same and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if of == high else of for of in least]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(docs).collect()}
    assert got == dict(enumerate(least)) and 12 < len(set(least)) < 200


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "other words here", "y"), (3, "A b c d e f", "z"), (4, None, "n"), (4, None, "n")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e f", "x"), (2, "other words here", "y"), (4, None, "n")]


def test_texts_and_their_keys_are_not_shuffled(spark, monkeypatch):
    shuffled, stored = [], near_duplicates.stored

    def watched(df, name):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        shuffled.extend(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", df._jdf.queryExecution().explainString(mode)))
        return stored(df, name)

    rows = [(k, " ".join(f"w{k // 3}x{word}" for word in range(50 + k % 2))) for k in range(30)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "docs")
    monkeypatch.setattr(near_duplicates, "stored", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        kept = watched(near_duplicates.keep_one_of_each(docs), "kept")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, 30, 3))
    assert shuffled and not [columns for columns in shuffled if re.search(r"\b(text|keys)#", columns)]


def test_vector_search_recall_and_odd_vectors(spark):
    points = np.random.default_rng(1).normal(size=(4200, 16)).astype(np.float32)
    points[100:160] = points[100]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, rows in got.groupby("query_id"):
        score = (points.astype(float) * points[query].astype(float)).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:10]) & set(rows.vec_id))
        assert np.allclose(rows.score, score[rows.vec_id])
    assert got.query_id.nunique() == 210 and hits / 2100 >= 0.9
    assert got[got.query_id == 100].vec_id.tolist() == list(range(101, 111))


def test_archives_store_repeated_pages_once(spark):
    pages = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "http://c", "WARC/1.1\r\n\r\nin a page\r\n\r\n"), (4, "http://d", None),
             (5, "http://e", ""), (6, "http://é", "é" * 50_000), (7, "http://g", "same")]
    path = scratch_path(spark, "archives")
    web_archive.write_archives(web_archive.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    got = {r.page_id: r for r in web_archive.read_archives(spark, path).collect()}
    originals = {1: 7, 2: 7, 4: 5}
    assert got.keys() == {page for page, _, _ in pages}
    for page, url, html in pages:
        payload, row = (html or "").encode(), got[page]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.refers_to) == (len(payload), originals.get(page))
        assert (row.record_type, row.payload) == (("revisit", None) if page in originals else ("response", payload))
    assert got[1].target_uri == "http://a/%0D%0AX: y" and got[2].target_uri is None


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", "1", 100), ("a", "x", "2", 1000), ("b", "y", "3", 2000), ("b", "z", "4", 900)]
    df = spark.createDataFrame(leaves, "_domain string, _lang string, _source string, tokens long")
    mixture = mixing.Mixture(weights={"domain": {"a": 1.0, "b": 3.0}}, epochs=1, share=0.5)
    got = {r._source: r.budget for r in mixing.leaf_budgets(df, mixture).collect()}
    assert got == {"1": 100.0, "2": 400.0, "3": 750.0, "4": 750.0}


def test_mixture_follows_the_budgets(spark):
    rows = [(k, "abcd" * (1 + k % 7), "en" if k % 3 else None, "s1" if k % 4 else "s2") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("epoch", F.lit("x"))
    mixture = mixing.Mixture(weights={"lang": {"en": 0.5, "": 0.5}}, domains={}, epochs=3)
    got = mixing.mix(docs, mixture).groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()
    total = sum(1 + k % 7 for k in range(4000))
    assert all(abs(r.n - total / 2) <= 14 for r in got) and len(got) == 2
    assert mixing.mix(docs, mixture).exceptAll(mixing.mix(docs.repartition(3), mixture)).isEmpty()
    assert mixing.mix(docs.limit(0), mixture).count() == 0


def test_sources_without_weight_take_no_budget(spark):
    rows = [(k, "abcd", "en", source) for k, source in enumerate(["unused"] * 5000 + ["small"] * 500 + ["large"] * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({"last": F.lit(1), "passes": F.lit(2), "slice_start": F.lit(3)})
    mixture = mixing.Mixture(weights={"source": {"unused": 0.0}}, domains={"large": "b"}, other_domain="a", share=1 / 3, epochs=1)
    got = {r.source: r.n for r in mixing.mix(docs, mixture).groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert got == {"small": 500, "large": 3000}
