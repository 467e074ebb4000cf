"""Hard negatives against a plain search over all pairs of rows made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score long"


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 40), st.integers(1, 40), st.integers(1, 40), st.integers(1, 9), st.integers(0, 99))
def test_strassen_is_the_matrix_product(rows, inner, columns, leaf, seed):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(-2 ** 24, 2 ** 24, (rows, inner)), rng.integers(-2 ** 24, 2 ** 24, (inner, columns))
    assert (hn.strassen(a, b, leaf) == a @ b).all()


def plain(rows, positives=5, negatives=5):
    whole = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % 10:
            continue
        score = lambda i: int((whole[i][1] * vector).sum())
        ranked = sorted((i for i in whole if i != anchor), key=lambda i: (-score(i), i))
        for positive in [i for i in ranked if whole[i][0] == label][:positives]:
            fits = [i for i in ranked if whole[i][0] != label and 80 * score(positive) <= 100 * score(i) <= 100 * score(positive)]
            out += [(anchor, positive, rank, i, score(positive), score(i)) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA)
    return sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    return [(i, int(rng.integers(0, 3)), (rng.integers(-2, 3, 6) / 2).tolist()) for i in range(240)]  # few values, so many ties


def test_same_as_a_plain_search(spark, rows):
    assert mined(spark, rows) == plain(rows) != []
    assert mined(spark, rows, positives=2, negatives=9) == plain(rows, 2, 9)


def test_any_number_of_stripes_blocks_and_tiles(spark, rows, monkeypatch):
    for name, value in (("STRIPE_ROWS", 70), ("BLOCK_ANCHORS", 9), ("TILE_ROWS", 16), ("TILE_ANCHORS", 4)):
        monkeypatch.setattr(hn, name, value)
    assert mined(spark, rows) == plain(rows)


def test_odd_rows_take_no_part(spark, rows):
    odd = [(500, None, [1.0] * 6), (510, 1, None), (520, 1, [1.0, None]), (530, 1, [float("nan")]), (None, 1, [1.0] * 6),
           (540, 2, [float("inf")] * 6)]
    assert mined(spark, rows + odd + rows[:50]) == plain(rows)  # repeated rows count once
    assert mined(spark, []) == [] == mined(spark, odd)
    assert mined(spark, [(10, 1, [1.0])]) == []


def test_shorter_vectors_are_filled_up(spark):
    rows = [(10, 1, [1.0, 1.0]), (11, 1, [1.0]), (12, 2, [0.9, 0.0, 5.0]), (13, 2, [])]
    assert mined(spark, rows) == [(10, 11, 1, 12, 65536, 58880)]


def test_products_are_exact_for_components_of_any_size(spark):
    rng = np.random.default_rng(5)
    for largest, kind in ((2 ** 9, np.float64), (2 ** 24, np.int64)):
        a, b = (rng.integers(largest - 9, largest, shape) for shape in ((40, 70), (70, 50)))
        assert hn._exact_kind(a, b, 70) is hn._exact_kind(-a, b, 70) is kind
        assert (hn.strassen(a.astype(kind), b.astype(kind), 1) == a @ b).all()
    long = [(i, i % 2, [60000.0 + i % 7, 60000.0 - i % 5, -60000.0]) for i in range(60)]  # too large for doubles
    assert mined(spark, long) == plain(long) != []


def test_a_tile_is_merged_only_with_the_best_rows_of_its_own_anchors(monkeypatch):
    held, merge = [], hn.Heaps.merge

    def watched(heaps, *found):
        held.append(len(heaps.slot))
        merge(heaps, *found)

    monkeypatch.setattr(hn.Heaps, "merge", watched)
    monkeypatch.setattr(hn, "TILE_ANCHORS", 4)
    rng = np.random.default_rng(7)
    ids, labels, vectors = np.arange(100), rng.integers(0, 2, 100), rng.integers(0, 9, (100, 6))
    for limits in (None, [300, 200]):
        block = hn._Block(3)
        block.add_anchors(ids, labels, vectors, pa.array([limits] * 100, pa.list_(pa.int64())))
        block.close()
        for start in (0, 50):
            block.meet(ids[start:start + 50], labels[start:start + 50], vectors[start:start + 50])
        assert block.result().num_rows > 100
    assert 0 < max(held) <= 4 * 2 * 3  # anchors of a tile, windows, rows of a heap
