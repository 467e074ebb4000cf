"""Codes and codebooks against plain Lloyd rounds that compare every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import vector_codes as vc

SCHEMA = "vec_id long, label int, embedding array<double>, codes string, error double"


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    off = lambda: ((cut[:, :, None] - books[:, None]) ** 2).sum(3)
    for _ in range(rounds):
        nearest = off().argmin(2)
        for part in range(parts):
            for entry in set(nearest[part]):
                books[part, entry] = cut[part][nearest[part] == entry].sum(0) // (nearest[part] == entry).sum()
    return books, off().argmin(2).T, off().min(2).sum(0)


@pytest.mark.parametrize("points, entries, spread", [(1, 1, 9), (3, 3, 2), (500, 64, 2), (900, 64, 90), (700, 37, 400), (64, 64, 5)])
def test_trees_find_the_nearest_entries(points, entries, spread):
    rng = np.random.default_rng(points)
    parts = rng.integers(-spread, spread, (3, points, 4))
    books = rng.integers(-spread, spread, (3, entries, 4))
    tree = vc.BoxTree(parts, vc.LEAF)
    labels, total, count = vc.nearest_entries(tree, vc.BoxTree(books, 1))
    found = np.empty_like(tree.order)
    np.put_along_axis(found, tree.order, labels, axis=1)
    nearest = ((parts[:, :, None] - books[:, None]) ** 2).sum(3).argmin(2)  # ties to the lower entry
    assert (found[:, :points] == nearest).all()
    for part in range(3):
        assert (count[part] == np.bincount(nearest[part], minlength=entries)).all()
        assert all((total[part, e] == parts[part][nearest[part] == e].sum(0)).all() for e in range(entries))


def compressed(spark, rows, **options):
    vectors = vc.usable_vectors(spark.createDataFrame([(*row, "x", 0.5) for row in rows], SCHEMA))
    books = vc.learn_codebooks(vectors, **options)
    return books, {row.vec_id: row for row in vc.with_label_errors(vc.vector_codes(vectors, books)).collect()}


def test_same_as_plain_rounds(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(0, 0.2, (400, 12))
    values[100:250] = values[7]  # copies
    rows = [(i, [0, 1, None][i % 3], v.tolist()) for i, v in enumerate(values)]
    books, coded = compressed(spark, rows[::-1], parts=4, entries=16, rounds=3)
    expected, codes, errors = plain(np.floor(values * 256).astype(np.int64), 4, 16, 3)
    assert (books == expected).all()
    assert all(bytes(codes[i].astype(np.uint8)) == coded[i].codes and errors[i] == coded[i].error for i in range(400))
    assert all(coded[i].label_error == sum(errors[i % 3::3]) for i in range(400))
    off = np.floor(values[9] * 256) - vc.decoded(coded[9].codes, books)
    assert (off ** 2).sum() == coded[9].error


def test_odd_and_few_rows(spark):
    bad = [(1, 1, None), (2, 1, [None]), (3, 1, [float("nan")]), (4, 1, [float("-inf")])]
    books, coded = compressed(spark, bad)
    assert coded == {} and books.shape[1] == 0
    books, coded = compressed(spark, bad + [(9, 1, [0.5] * 17), (8, 2, []), (7, None, [1e30])])
    assert sorted(coded) == [7, 8, 9] and all(row.error == 0 for row in coded.values())  # each is an entry of its own
    assert books.shape == (16, 3, 2) and books[0, 0, 0] == 2 ** 24
    assert compressed(spark, [(1, 1, [])])[1][1].codes == bytes(16)


def test_digest_lists_all_components():
    import hashlib
    assert vc.codebook_digest(np.array([[[1, -2]], [[3, 4]]])) == hashlib.sha256(b"1,-2,3,4").hexdigest()
