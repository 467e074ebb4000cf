"""Results must not depend on partitioning or chunking, and the iterative jobs
must agree with plain single-machine versions on small inputs."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number
from quarry.operators.scans import linear_fold, run_numbers, running
from quarry.plans import graph, points, qa


@pytest.fixture(scope="module")
def keyed(spark):
    rng = random.Random(7)
    # key 0 is a hot key holding about a third of the rows
    rows = [(0 if rng.random() < 0.34 else rng.randint(1, 20), i, rng.choice([None, -3.0, 1.5, 2.0, 7.25]),
             rng.choice(["x", "y", None])) for i in range(3000)]
    return spark.createDataFrame(rows, "k long, pos long, v double, s string")


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_global_row_number_matches_window(spark, keyed, parts):
    ranked = global_row_number(keyed, [F.col("v").desc_nulls_last(), F.col("pos")], num_partitions=parts)
    expected = keyed.withColumn("rank", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "pos")))
    assert sorted(ranked.select("pos", "rank").collect()) == sorted(expected.select("pos", "rank").collect())


@pytest.mark.parametrize("how", ["sum", "max", "min", "count"])
@pytest.mark.parametrize("width", [1, 7, 100000])
def test_chunked_running_matches_window(spark, keyed, how, width):
    got = running(keyed, ["k"], "pos", F.col("v"), "out", how=how, width=width)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    agg = {"sum": F.coalesce(F.sum("v").over(w), F.lit(0.0)), "max": F.max("v").over(w),
           "min": F.min("v").over(w), "count": F.count(F.lit(1)).over(w)}[how]
    expected = keyed.withColumn("out", agg)
    a = sorted((r["pos"], r["out"]) for r in got.collect())
    b = sorted((r["pos"], r["out"]) for r in expected.collect())
    assert [(p, None if o is None else float(o)) for p, o in a] == [(p, None if o is None else float(o)) for p, o in b]


@pytest.mark.parametrize("width", [1, 5, 100000])
def test_chunked_runs_match_sequential(spark, keyed, width):
    got = {r["pos"]: r["run"] for r in run_numbers(keyed, ["k"], "pos", "s", "run", width=width).collect()}
    pdf = keyed.toPandas().sort_values(["k", "pos"])
    expected = {}
    for _, grp in pdf.groupby("k"):
        run, prev = 0, object()
        for pos, s in zip(grp["pos"], grp["s"]):
            if run == 0 or not (s == prev or (s is None and prev is None)):
                run += 1
            prev = s
            expected[pos] = run
    assert got == expected


def test_linear_fold_matches_sequential(spark, keyed):
    got = {r["k"]: (r["folded"], r["n"]) for r in linear_fold(keyed, ["k"], "pos", "v", 0.9, 0.1, width=13).collect()}
    pdf = keyed.toPandas().sort_values(["k", "pos"])
    for k, grp in pdf.groupby("k"):
        s, n = 0.0, 0
        for v in grp["v"]:
            if v is None or (isinstance(v, float) and np.isnan(v)):
                continue
            s, n = 0.9 * s + 0.1 * v, n + 1
        if n:
            assert got[k][1] == n and abs(got[k][0] - s) < 1e-9


def test_samples_repeatable_and_exact(spark, small_dir):
    a = points.sample_uniform(spark, small_dir).collect()
    b = points.sample_uniform(spark, small_dir).collect()
    assert len(a) == 45 and len({r["id"] for r in a}) == 45
    assert sorted(r["id"] for r in a) == sorted(r["id"] for r in b)
    draws = points.sample_with_replacement(spark, small_dir).collect()
    assert sorted(r["draw"] for r in draws) == list(range(32))
    assert all(r["features"] is not None and len(r["features"]) == 3 for r in draws)
    strided = points.sample_strided(spark, small_dir).collect()
    valid = sorted(r["id"] for r in spark.read.parquet(os.path.join(small_dir, "points.parquet")).collect()
                   if r["features"] is not None and len(r["features"]) == 3)
    step = len(valid) // 32
    assert {r["draw"]: r["id"] for r in strided} == {i: valid[i * step] for i in range(32)}


def test_generated_points_in_their_cells(spark, small_dir):
    pts = points.generate_points(spark, small_dir).collect()
    assert len(pts) == spark.read.parquet(os.path.join(small_dir, "points.parquet")).count()
    for r in pts[:200]:
        for c, v in zip((1, 5, 7), r["features"]):
            low = ((r["id"] + c) % 32) / 32
            assert low <= v < low + 0.5


def _md5(i):
    return hashlib.md5(str(i).encode()).hexdigest()


def test_kmeans_matches_numpy(spark, small_dir):
    pdf = pd.read_parquet(os.path.join(small_dir, "points.parquet"))
    pdf = pdf[pdf.features.map(lambda f: f is not None and len(f) == 3)]
    pdf = pdf.assign(h=pdf.id.map(_md5)).sort_values(["h", "id"])
    X = np.stack(pdf.features.to_numpy())
    C = X[:32].copy()
    for _ in range(100):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = np.array([X[lab == i].mean(axis=0) if (lab == i).any() else C[i] for i in range(len(C))])
        shift = ((new - C) ** 2).sum(axis=1)
        C = new
        if (shift <= 0.01).all():
            break
    lab = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    got = points.kmeans_points(spark, small_dir).orderBy("centre").collect()
    assert np.allclose(np.array([[r["x"], r["y"], r["z"]] for r in got]), C, atol=1e-9)
    assert [r["members"] for r in got] == [int((lab == i).sum()) for i in range(len(C))]


def test_qa_clustering_matches_python(spark, small_dir):
    vecs = qa.qa_vectors(spark, small_dir).toPandas()
    vecs = vecs.assign(h=vecs.question_id.map(_md5)).sort_values(["lang_index", "h", "question_id"])
    seeds = vecs.groupby("lang_index").head(3)
    C = [(int(x), int(s)) for x, s in zip(seeds.x, seeds.best_score)]
    P = list(zip(vecs.x.astype(int), vecs.best_score.astype(int)))

    def nearest(p):
        return min(range(len(C)), key=lambda i: ((p[0] - C[i][0]) ** 2 + (p[1] - C[i][1]) ** 2, i))

    def tdiv(a, b):
        return int(a / b) if abs(a) < 2 ** 52 else (abs(a) // b) * (1 if a >= 0 else -1)

    for _ in range(120):
        groups = {}
        for p in P:
            groups.setdefault(nearest(p), []).append(p)
        new = [(tdiv(sum(q[0] for q in groups[i]), len(groups[i])), tdiv(sum(q[1] for q in groups[i]), len(groups[i])))
               if i in groups else C[i] for i in range(len(C))]
        shift = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(C, new))
        C = new
        if shift < 20:
            break
    groups = {}
    for p in P:
        groups.setdefault(nearest(p), []).append(p)
    expected = []
    for i, members in groups.items():
        langs = pd.Series([m[0] // 50000 for m in members]).value_counts()
        top = min(langs[langs == langs.max()].index)
        scores = sorted(m[1] for m in members)
        n = len(scores)
        med = tdiv(scores[(n - 1) // 2] + scores[n // 2], 2)
        expected.append((med, i, qa.LANGUAGES[top], langs.max() * 100.0 / n, n))
    expected = [(lang, pct, n, med) for med, _, lang, pct, n in sorted(expected)]
    got = [(r["lang"], r["percent"], r["size"], r["median_score"]) for r in qa.qa_clustering(spark, small_dir).collect()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and abs(g[1] - e[1]) < 1e-9 and g[2:] == e[2:]


def test_bfs_matches_python(spark, small_dir):
    e = pd.read_parquet(os.path.join(small_dir, "edges.parquet")).drop_duplicates()
    e = e[e.src != e.dst]
    starts = sorted(set(e[e.label == "Enter"].src))
    adj = {}
    for s, d, lab in zip(e.src, e.dst, e.label):
        adj.setdefault(s, []).append((d, lab))
    best = {s: ((), None) for s in starts}
    dist = {s: 0 for s in starts}
    frontier, depth = list(starts), 0
    while frontier:
        depth += 1
        cand = {}
        for u in frontier:
            for v, lab in adj.get(u, []):
                if v not in dist:
                    key = (best[u][0] + (lab,), u)
                    if v not in cand or key < cand[v]:
                        cand[v] = key
        for v, (path, u) in cand.items():
            best[v], dist[v] = (path, u), depth
        frontier = list(cand)
    expected = {(n, dist[n], best[n][1], best[n][0][-1] if best[n][0] else None) for n in dist}
    got = {(r["node"], r["dist"], r["prev"], r["label"]) for r in graph.bfs_levels(spark, small_dir).collect()}
    assert got == expected
    goal = max(dist, key=lambda n: (dist[n], -n))
    row = graph.shortest_path(spark, small_dir).first()
    assert (row["goal"], row["dist"], list(row["path"])) == (goal, dist[goal], list(best[goal][0]))


@pytest.mark.parametrize("buckets", [1, 7, 1000])
def test_rows_at_ranks_exact(spark, buckets):
    from quarry.operators.ordering import rows_at_ranks
    rng = random.Random(3)
    ids = rng.sample(range(-10_000, 10_000), 2500)
    df = spark.createDataFrame([(i, i * 2) for i in ids], "id long, v long").repartition(5)
    ranks = [0, 1, 17, 999, 2499, 2500, 123]
    got = {r["pos"]: r["id"] for r in rows_at_ranks(df, "id", ranks, buckets=buckets).collect()}
    ordered = sorted(ids)
    assert got == {r: ordered[r] for r in ranks if r < len(ordered)}


def test_cluster_members_agree_with_report(spark, small_dir):
    members = qa.qa_cluster_members(spark, small_dir)
    sizes = sorted(r["n"] for r in members.groupBy("centre").agg(F.count("*").alias("n")).collect())
    report = sorted(r["size"] for r in qa.qa_clustering(spark, small_dir).collect())
    assert sizes == report
    assert members.count() == qa.qa_vectors(spark, small_dir).count()


def test_uniform_sample_ignores_partitioning(spark, small_dir):
    pts = spark.read.parquet(os.path.join(small_dir, "points.parquet"))
    picks = [sorted(r["id"] for r in points.uniform_sample(pts.repartition(n), 45).collect()) for n in (1, 3, 11)]
    assert picks[0] == picks[1] == picks[2] and len(set(picks[0])) == 45
    other_seed = sorted(r["id"] for r in points.uniform_sample(pts, 45, seed=7).collect())
    assert other_seed != picks[0]
    gen_a = points.generate_points(spark, small_dir).orderBy("id").collect()
    gen_b = points.generate_points(spark, small_dir).orderBy("id").collect()
    assert gen_a == gen_b


def test_signal_to_noise_of_the_points(spark, small_dir):
    valid = points.valid_points(spark.read.parquet(f"{small_dir}/points.parquet"))
    centres = points.fit(valid).centres
    rows = [(r.x, r.y, r.z) for r in valid.collect()]
    noise = sum(min(math.dist(row, centre[:3]) for centre in centres) for row in rows)
    expected = sum(math.hypot(*row) for row in rows) / noise
    assert math.isclose(points.cluster_snr(spark, small_dir).first().snr, expected, rel_tol=1e-9)
