"""Generic table operations on small rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import relational as R


def test_union_by_key_later_input_wins(spark):
    a = spark.createDataFrame([("t1", 1, "x"), ("t2", 2, "x")], "k string, seq long, who string")
    b = spark.createDataFrame([("t1", 5, "y"), ("t3", 6, "y"), ("t3", 4, "z")], "k string, seq long, who string")
    empty = spark.createDataFrame([], "k string, seq long, who string")
    got = {r["k"]: r["who"] for r in R.union_by_key([a, b], ["k"], "seq").collect()}
    assert got == {"t1": "y", "t2": "x", "t3": "z"}
    assert R.union_by_key([a, empty], ["k"], "seq").count() == 2
    assert R.union_by_key([empty, a], ["k"], "seq").count() == 2


def test_membership_and_sets(spark):
    s = spark.createDataFrame([(1,), (2,), (2,)], "value int")
    t = spark.createDataFrame([(2,), (3,)], "value int")
    def vals(df):
        return sorted(r[0] for r in df.collect())
    assert vals(R.set_union(s, t)) == [1, 2, 3]
    assert vals(R.set_intersect(s, t)) == [2]
    assert vals(R.set_difference(s, t)) == [1]
    assert vals(R.set_image(s, F.col("value") * 10)) == [10, 20]
    assert vals(R.contains_keys(s, t, ["value"])) == [2, 2]
    assert vals(R.remove_keys(s, t, ["value"])) == [1]


def test_positions(spark):
    df = spark.createDataFrame([(1, i, chr(97 + i)) for i in range(5)] + [(2, 0, "z")], "k long, pos long, v string")
    got = sorted((r["k"], r["v"]) for r in R.slice_by_position(df, ["k"], "pos", 1, 2).collect())
    assert got == [(1, "b"), (1, "c")]
    assert sorted(r["v"] for r in R.drop_by_position(df, ["k"], "pos", "last").collect()) == list("abcd")
    assert sorted(r["v"] for r in R.drop_by_position(df, ["k"], "pos", "first").collect()) == list("bcde")
    assert sorted(r["v"] for r in R.drop_by_position(df, ["k"], "pos", 2).collect()) == list("abdez")


def test_concat_and_smallest(spark):
    a = spark.createDataFrame([(2, "b"), (1, "a"), (1, "a")], "i long, v string")
    b = spark.createDataFrame([(0, "c")], "i long, v string")
    got = [r["v"] for r in R.concat_ordered([a, b], "i").orderBy("pos").collect()]
    assert got == ["a", "a", "b", "c"]
    assert [r["i"] for r in R.smallest_k([a, b], "i", 3).collect()] == [0, 1, 1]


def test_totals_and_quantifiers(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 0), (2, None)], "k long, v long")
    got = {r["k"]: (r["total"], r["largest"], r["smallest"], r["entries"])
           for r in R.column_totals(df, ["k"], "v").collect()}
    assert got == {1: (3, 2, 0, 3), 2: (0, None, None, 0)}
    empty = spark.createDataFrame([], "k long, v long")
    row = R.quantify(empty, [], F.col("v") > 0).first()
    assert (row["all"], row["any"]) == (True, False)


def test_array_reshaping(spark):
    df = spark.createDataFrame([([1, 2, 3], ["a", "b"], [[1, 2], [3]])], "x array<int>, y array<string>, n array<array<int>>")
    row = df.select(R.zip_shorter(F.col("x"), F.col("y")).alias("z"), R.flatten_nested(F.col("n")).alias("f")).first()
    assert [(p[0], p[1]) for p in row["z"]] == [(1, "a"), (2, "b")]
    assert row["f"] == [1, 2, 3]
    pairs = df.select(R.zip_shorter(F.col("x"), F.col("y")).alias("z"))
    xs, ys = R.unzip(F.col("z"), ["0", "1"])
    got = pairs.select(xs.alias("a"), ys.alias("b")).first()
    assert (got["a"], got["b"]) == ([1, 2], ["a", "b"])


def test_flat_map_keeps_order(spark):
    df = spark.createDataFrame([(0, [5, 6]), (1, [7])], "pos long, arr array<int>")
    got = [(r["pos"], r["inner_pos"], r["value"]) for r in
           R.flat_map_rows(df, F.col("arr")).orderBy("pos", "inner_pos").collect()]
    assert got == [(0, 0, 5), (0, 1, 6), (1, 0, 7)]
