"""Small hand-checked cases for the operators, built from rows made up for the test."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.text import char_signature, code_points, multiset_remainder, split_on_space
from quarry.operators import kmeans
from quarry.operators.blur import box_blur
from quarry.operators.graph import bfs
from quarry.operators.ledger import balances
from quarry.operators.scans import run_numbers, running
from quarry.plans import compression, graph, pixels, posts, qa, survey
from quarry.plans.ledger import sparse_add
from quarry.plans.profiles import close_pairs
from quarry.sources.tables import SCHEMAS
from tests.conftest import make_df


def one_col(df, col):
    return [r[col] for r in df.collect()]


def test_classify_columns_prefix_precedence():
    cols = ["t010101", "t180101", "t180301", "t050101", "t180501", "t180201", "t500101", "telfs"]
    groups = survey.classify_column_names(cols)
    assert groups == {"primary": ["t010101", "t180101", "t180301"], "work": ["t050101", "t180501"],
                      "other": ["t180201"]}


def test_labels_and_filter(spark):
    rows = [("a", 1.0, 1.0, 2.0, 60.0), ("b", 2.0, 2.0, 3.0, None), ("c", 3.0, 1.0, 23.0, 0.0),
            ("d", 4.0, 2.0, 24.0, 0.0), ("e", 5.0, 1.0, 55.0, 0.0), ("f", 1.0, 1.0, 56.0, 0.0),
            ("g", None, 1.0, 30.0, 0.0), ("h", 1.0, 2.0, None, 0.0)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, t010101 double")
    got = {r["tucaseid"]: (r["working"], r["sex"], r["age"], r["primaryNeeds"])
           for r in survey.usage_summary(df).collect()}
    assert got == {"a": ("working", "male", "elder", 1.0), "b": ("working", "female", "young", 0.0),
                   "c": ("not working", "male", "young", 0.0), "d": ("not working", "female", "active", 0.0),
                   "f": ("working", "male", "elder", 0.0), "h": ("working", "female", "elder", 0.0)}


def test_report_forms_agree(spark, small_dir):
    a = survey.survey_report(spark, small_dir).collect()
    b = survey.survey_report_sql(spark, small_dir, "first_name_for_view").collect()
    c = survey.survey_report_sql(spark, small_dir, "another_view").collect()
    d = survey.survey_report_typed(spark, small_dir).collect()
    assert a == b == c == d


def test_conform_rejects_mistyped(spark):
    df = spark.createDataFrame([("w", "m", "young", 1, 2.0, 3.0)],
                               "working string, sex string, age string, primaryNeeds int, work double, other double")
    with pytest.raises(TypeError):
        survey.conform(df, survey.SUMMARY_SCHEMA)


def test_wide_csv_schema_and_failfast(spark):
    folder = tempfile.mkdtemp(prefix="quarry-csv-")
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as f:
        f.write("tucaseid,telfs,tesex,teage,t010101,t050101\n1,1,1,30,60,120\n")
    df = survey.read_survey(spark, good)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] + ["double"] * 5
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as f:
        f.write("tucaseid,telfs,tesex\n1,x,1\n")
    with pytest.raises(Exception):
        survey.read_survey(spark, bad).collect()
    # made-up cells that are no numbers: in a column without use, and in a row that the report leaves out
    for name, row in (("column", "1,1,1,30,60,x"), ("row", "1,5,1,x,60,1")):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write(f"tucaseid,telfs,tesex,teage,t010101,t500101\n2,1,1,30,,7\n{row}\n")
        with pytest.raises(Exception, match="not a number"):
            survey.usage_grouped(survey.usage_summary(survey.read_survey(spark, path))).collect()


def test_postings_csv_to_one_vector(spark):
    folder = tempfile.mkdtemp(prefix="quarry-postings-")
    path = os.path.join(folder, "postings.csv")
    with open(path, "w") as f:
        f.write("1,1,,,9,Java\n2,2,,1,3\n2,3,,1,7\n1,4,,,5,PHP\n2,5,,99,8\n")
    vecs = qa.vectors(qa.read_postings_csv(spark, path)).collect()
    assert [(r["x"], r["best_score"]) for r in vecs] == [(50000, 7)]
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("1,,,,9,Java\n")
    with pytest.raises(Exception):
        qa.read_postings_csv(spark, os.path.join(folder, "bad.csv")).collect()


def test_integer_centre_and_median_truncate(spark):
    vecs = spark.createDataFrame([(1, 0, 0, -3), (2, 0, 0, 0)], "question_id long, lang_index int, x long, best_score int")
    report = qa.cluster_report(vecs, per_stratum=1).collect()
    assert [(r["lang"], r["percent"], r["size"], r["median_score"]) for r in report] == [("JavaScript", 100.0, 2, -1)]


def test_split_on_space(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("\ta b\t ",)], "value string")
    assert one_col(df.select(split_on_space(F.col("value")).alias("t")), "t") == \
        [["", "a", "", "b"], [""], [], ["\ta", "b\t"]]


def test_keyed_post_precedence(spark):
    df = spark.createDataFrame([(1, "x", "same", 5), (2, "y", "same", 7), (3, None, "solo", 1)],
                               "seq long, user string, text string, retweets int")
    first = {r["text"]: r["user"] for r in posts.first_by_text(df).collect()}
    union = {r["text"]: r["user"] for r in posts.union_by_user(df).collect()}
    assert first == {"same": "x", "solo": None}
    assert union == {"same": "y", "solo": None}


def test_ranking_ties_by_text(spark):
    df = spark.createDataFrame([(1, "u", "b", 20), (2, "u", "a", 20), (3, "u", "c", 7), (4, "u", "d", 9)],
                               "seq long, user string, text string, retweets int")
    assert [r["text"] for r in posts.ranked(df).orderBy("rank").collect()] == ["a", "b", "d", "c"]


def test_length_grades(spark):
    # remaining 52, 15, 12, 0, -1, -5; the last text has one character outside the basic plane
    texts = ["x" * 88, "x" * 125, "x" * 128, "x" * 140, "x" * 141, "x" * 145, "\U0001F600"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    remaining, colour = posts.budget_grade(F.col("text"))
    got = [(r[0], r[1]) for r in df.select(remaining, colour).collect()]
    assert got == [(52, "green"), (15, "green"), (12, "orange"), (0, "orange"), (-1, "red"), (-5, "red"),
                   (139, "green")]


def test_running_sum_with_seed(spark):
    df = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "pos long, v long")
    out = running(df, [], "pos", F.col("v"), "s", how="sum", width=1, seed=F.lit(100))
    assert [r["s"] for r in out.orderBy("pos").collect()] == [101, 103, 106]


def test_run_lengths(spark):
    vals = list("aaabcca")
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "k long, pos long, v string")
    for width in (1, 2, 100):
        runs = run_numbers(df, ["k"], "pos", "v", "run", width=width)
        enc = runs.groupBy("run").agg(F.first("v").alias("v"), F.count("*").alias("n")).orderBy("run").collect()
        assert [(r["v"], r["n"]) for r in enc] == [("a", 3), ("b", 1), ("c", 2), ("a", 1)]


def test_sparse_add(spark):
    a = spark.createDataFrame([(1, 2.0), (3, 4.0), (5, 6.2)], "idx int, c double")
    b = spark.createDataFrame([(0, 3.0), (3, 7.0)], "idx int, c double")
    got = {r["idx"]: r["c"] for r in sparse_add(a, b, ["idx"], "c").collect()}
    assert got == {0: 3.0, 1: 2.0, 3: 11.0, 5: 6.2}


def test_ledger_refusals(spark):
    df = spark.createDataFrame([(1, 7, "deposit", 50), (2, 7, " Withdraw", 60), (3, 7, "withdraw", 10),
                                (4, 7, "deposit", -5), (5, 7, "adjust", 5), (3, 7, "withdraw", 10)],
                               "entry_id long, account long, kind string, amount long")
    got = [(r["accepted"], r["balance"]) for r in balances(df).orderBy("entry_id").collect()]
    assert got == [(True, 50), (False, 50), (True, 40), (False, 40), (False, 40)]


def test_line_of_sight(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (1, 1, 1.0), (1, 2, 8.0), (1, 3, 9.0)],
                               "track_id long, pos long, height double")
    ratio = F.when(F.col("pos") > 0, F.col("height") / F.col("pos"))
    out = running(df, ["track_id"], "pos", ratio, "m", how="max", width=2, seed=F.lit(0.0))
    assert [r["m"] for r in out.orderBy("pos").collect()] == [0.0, 1.0, 4.0, 4.0]


def _image(spark, rows):
    data = [(1, len(rows[0]), len(rows), x, y, v, v, v, v) for y, row in enumerate(rows) for x, v in enumerate(row)]
    return spark.createDataFrame(data, "image_id long, width int, height int, x int, y int, r int, g int, b int, a int")


def test_blur_cases(spark):
    img = _image(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8], [50, 11, 16]])
    out = {(r["x"], r["y"]): r["r"] for r in box_blur(img, 1).collect()}
    assert out[(1, 2)] == 12
    three = _image(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8]])
    strip = box_blur(three, 1, y_range=(0, 2)).collect()
    got = {(r["x"], r["y"]): r["g"] for r in strip}
    assert got == {(0, 0): 2, (1, 0): 2, (2, 0): 3, (0, 1): 3, (1, 1): 4, (2, 1): 4}
    wide = _image(spark, [[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]])
    rows = {}
    for r in box_blur(wide, 2).collect():
        rows.setdefault(r["y"], {})[r["x"]] = r["b"]
    assert all([row[x] for x in range(4)] == [4, 5, 5, 6] for row in rows.values())
    same = _image(spark, [[x + y for x in range(5)] for y in range(5)])
    assert sorted(box_blur(same, 0).collect()) == sorted(same.select("image_id", "x", "y", "r", "g", "b", "a").collect())


def test_assign_and_update(spark):
    pts = spark.createDataFrame([(i, float(sx), float(sy), 0.0) for i, (sx, sy) in
                                 enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])], "id long, x double, y double, z double")
    centres = [(1.0, 0.0, 0.0), (-1.0, 0.0, 0.0)]
    got = {r["id"]: r["centre"] for r in kmeans.assign(pts, ["x", "y", "z"], centres).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1}
    empty = spark.createDataFrame([], "id long, x double, y double, z double")
    upd = kmeans.update_centroids(empty, ["x", "y", "z"], [(1.0, 2.0, 3.0)]).collect()
    assert [(r["x"], r["y"], r["z"], r["members"]) for r in upd] == [(1.0, 2.0, 3.0, 0)]


def test_signatures_and_remainder(spark):
    df = spark.createDataFrame([("Robert", "lard", "r")], "w string, big string, small string")
    row = df.select(char_signature(F.col("w")).alias("sig"),
                    multiset_remainder(F.array_sort(code_points(F.col("big"))), code_points(F.col("small"))).alias("rem")
                    ).first()
    assert row["sig"] == "beorrt" and row["rem"] == "adl"


def test_close_pairs_band_join(spark):
    vals = [(1, 0.0), (2, 0.49), (3, 0.98), (4, 1.0), (5, 3.0), (6, -0.3), (7, 2.75)]
    df = spark.createDataFrame(vals, "k long, v double")
    got = {(r["a"], r["b"]) for r in close_pairs(df, "k", "v", 0.5).collect()}
    brute = {(a, b) for a, va in vals for b, vb in vals if a < b and abs(va - vb) < 0.5}
    assert got == brute and (2, 3) in got and (2, 4) not in got


def test_walk_matches_step_by_step():
    import numpy as np
    from quarry.operators.ledger import DEPOSIT, REFUSE, WITHDRAW, walk
    rng = np.random.default_rng(5)
    for trial in range(200):
        n = int(rng.integers(0, 300))
        codes = rng.choice([DEPOSIT, WITHDRAW, REFUSE], size=n, p=[0.35, 0.55, 0.1])
        amounts = rng.integers(1, 100, size=n)
        start = int(rng.integers(0, 200))
        b, acc, aft = start, [], []
        for c, a in zip(codes, amounts):
            ok = c == DEPOSIT or (c == WITHDRAW and a <= b)
            b += (a if c == DEPOSIT else -a) if ok else 0
            acc.append(bool(ok))
            aft.append(b)
        got_acc, got_aft, got_final = walk(codes, amounts, start)
        assert list(got_acc) == acc and list(got_aft) == aft and got_final == b


def test_array_squared_distance(spark):
    from quarry.functions.vectors import array_squared_distance
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 0.0]), ([], [2.0])], "a array<double>, b array<double>")
    assert [r[0] for r in df.select(array_squared_distance(F.col("a"), F.col("b"))).collect()] == [4.0, 0.0]


def test_density_seeds_of_an_image_smaller_than_the_seed_count(spark):
    rows = [(1, 8, 8, x, y, 4 * x, 200, 8 * y, 255) for x in range(8) for y in range(8)]
    image = spark.createDataFrame(rows, SCHEMAS["pixels"])
    seeds = pixels.density_seed_table(image, 32).collect()
    assert len(seeds) == 32 and {(s.r, s.g, s.b) for s in seeds} <= {row[5:8] for row in rows}
    painted = pixels.quantize(image).collect()
    assert len(painted) == 64 and len({(p.r, p.g, p.b) for p in painted}) <= 32 and {p.a for p in painted} == {255}


def test_json_posts_as_lines_and_as_an_array(spark, tmp_path):
    one = '{"seq": 1, "user": "a", "text": "t", "retweets": 1.0}'
    (tmp_path / "lines.json").write_text(f"{one}\n{one}\n{one}\n")
    (tmp_path / "array.json").write_text(f"[{one},\n{one}]")
    assert posts.read_posts_source(spark, str(tmp_path / "lines.json")).count() == 3
    assert posts.read_posts_source(spark, str(tmp_path / "array.json")).count() == 2


def test_search_follows_a_long_chain_and_stops_at_a_goal(spark):
    chain = [(k, k + 1, "Right") for k in range(20)] + [(0, 0, "Enter"), (0, 1, "Down"), (7, 3, "Left")]
    edges = make_df(spark, chain, "src long, dst long, label string")
    levels = bfs(edges, graph.start_states(edges), None)
    assert {r.node: r.dist for r in levels.all().collect()} == {k: k for k in range(21)} and levels.depth == 20
    assert bfs(edges, graph.start_states(edges), None, goal=5).depth == 5
    assert [tuple(r) for r in graph.moves_to(edges, 5).collect()] == [(5, 5, ["Down"] + ["Right"] * 4)]
    assert graph.moves_to(edges, 99).count() == 0 and graph.moves_to(edges, None).count() == 0


def test_large_levels_are_searched_alike(spark, monkeypatch):
    edges = make_df(spark, [(a, b, "DRLU"[(a + b) % 4]) for a in range(30) for b in (2 * a + 1, 2 * a + 2, a // 2, a + 3)] + [(0, 1, "Enter")],
                    "src long, dst long, label string")
    small = {tuple(r) for r in bfs(edges, graph.start_states(edges)).all().collect()}
    monkeypatch.setattr("quarry.operators.graph.SMALL_LEVEL", 0)
    monkeypatch.setattr("quarry.operators.graph.BROADCAST_FRONTIER", 0)
    assert {tuple(r) for r in bfs(edges, graph.start_states(edges)).all().collect()} == small


def test_a_search_for_a_goal_meets_only_states_that_lead_to_it(spark, monkeypatch):
    import quarry.operators.graph as search
    sizes, store = [], search.Levels.store

    def counted(*args):
        found = store(*args)
        sizes.append(found[0])
        return found

    monkeypatch.setattr(search.Levels, "store", counted)
    aside = [(0, k, "Down") for k in range(100, 200)] + [(k, k + 100, "Down") for k in range(100, 200)]
    edges = make_df(spark, [(0, 1, "Enter"), (1, 2, "Left"), (2, 3, "Up")] + aside, "src long, dst long, label string")
    assert [tuple(r) for r in graph.moves_to(edges, 3).collect()] == [(3, 3, ["Enter", "Left", "Up"])]
    assert sizes == [1, 1, 1, 1]


@pytest.mark.parametrize("largest", [2 ** 63 - 1, 0])
def test_the_smallest_of_all_shortest_ways_to_a_goal_is_found(spark, monkeypatch, largest):
    monkeypatch.setattr("quarry.operators.graph.MAX_PATH_NUMBER", largest)
    rng = random.Random(5)
    layer = lambda k: range(10 * k, 10 * k + 10)
    rows = [(a, b, rng.choice("DLRU")) for k in range(5) for a in layer(k) for b in rng.sample(layer(k + 1), 4)]
    rows += [(a, a, "Enter") for a in layer(0)] + rows[:20]
    ways = {a: [] for a in layer(0)}
    for k in range(5):
        for a, b, label in rows:
            if a in layer(k) and a in ways and a != b:
                ways[b] = min(ways.get(b, ["~"]), ways[a] + [label])
    edges = make_df(spark, rows, "src long, dst long, label string")
    goal = max(ways)
    assert [tuple(r) for r in graph.moves_to(edges, goal).collect()] == [(goal, 5, ways[goal])]


@pytest.mark.parametrize("small_level", [200_000, 0])
def test_path_numbers_are_replaced_before_they_outgrow_a_long(spark, monkeypatch, small_level):
    edges = make_df(spark, [(a, b, "DRLU"[(a + b) % 4]) for a in range(12) for b in (2 * a + 1, 2 * a + 2, a + 3)] + [(0, 1, "Enter")],
                    "src long, dst long, label string")
    plain = {tuple(r) for r in bfs(edges, graph.start_states(edges)).all().drop("prank").collect()}
    monkeypatch.setattr("quarry.operators.graph.MAX_PATH_NUMBER", 0)
    monkeypatch.setattr("quarry.operators.graph.SMALL_LEVEL", small_level)
    assert {tuple(r) for r in bfs(edges, graph.start_states(edges)).all().drop("prank").collect()} == plain


def test_a_search_round_shuffles_neither_edges_nor_reached_states(spark, monkeypatch):
    import quarry.operators.graph as search
    shuffles, next_level = [], search.next_level

    def watched(*args):
        level = next_level(*args)
        level.collect()
        plan = level._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
        kept = None  # indent of the kept table whose own plan is being passed over
        for line in plan.split("\n"):
            indent = len(line) - len(line.lstrip(" :"))
            if kept is None or indent <= kept:
                kept = indent if "InMemoryRelation" in line else None
                shuffles.extend([line] if "Exchange hashpartitioning" in line else [])
        return level

    monkeypatch.setattr(search, "next_level", watched)
    monkeypatch.setattr(search, "ROWS_PER_PARTITION", 20)
    edges = make_df(spark, [(a, b, "Down") for a in range(40) for b in (2 * a + 1, 2 * a + 2)] + [(0, 0, "Enter")],
                    "src long, dst long, label string")
    assert search.bfs(edges, graph.start_states(edges), 4).all().count() == 31
    assert shuffles == []


def test_prefix_code_round_trip(spark):
    lines = make_df(spark, [(1, "abracadabra ß𝒳"), (2, ""), (3, None), (4, " a\n\t")], "line_id long, value string")
    codes = compression.learn_codes(lines)
    assert compression.prefix_codes({"a": 1, "b": 1, "c": 2, "d": 2}) == {"a": "00", "b": "01", "c": "10", "d": "11"}
    assert compression.prefix_codes({"x": 3}) == {"x": "0"} and compression.prefix_codes({}) == {}
    coded = lines.select("line_id", "value", compression.encoded(F.col("value"), codes).alias("bits"))
    rows = coded.select("line_id", "value", "bits", compression.decoded(F.col("bits"), codes).alias("back")).collect()
    assert all(r.back == r.value and (r.bits is None) == (r.value is None) for r in rows)


def test_posts_of_named_users(spark):
    # made-up files: three posts, one of them without a count, an empty array, and a file that nobody claims
    content = '[{"text": "a \\"b\\"\\n", "retweets": 51.9}, {"text": "none"}, {"text": "c", "retweet_count": 2.0}]'
    files = spark.createDataFrame([("x", content), ("y", "[]"), ("z", content)], "name string, content string")
    users = spark.createDataFrame([("x", "Ann "), ("y", "Bo")], "name string, user string")
    good, aside = posts.posts_of_users(files, users)
    assert sorted(map(tuple, good.collect())) == [("Ann ", 0, 'a "b"\n', 51), ("Ann ", 2, "c", 2)]
    assert [tuple(r) for r in aside.collect()] == [("Ann ", 1, "none")]
    with pytest.raises(Exception):
        posts.posts_of_users(files.limit(1).withColumn("content", F.lit("[{")), users)[0].collect()
