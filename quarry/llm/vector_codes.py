"""Compression of vectors to one byte per part, with codebooks by dual-tree Lloyd rounds.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in its position's codebook. Lloyd's rounds assign all parts and move every entry to
the mean of its parts.

To assign a block of vectors, its parts and the codebook's entries are each arranged in a
tree of boxes. Pairs of boxes are refined from the roots down. A pair is dropped if every
point of the one box is nearer to some known entry than to anything in the other box. When
one entry is left for a box, all its parts are assigned at once, and their sum, stored
with the box, goes to the entry. Only leaves with several entries left are compared part
by part. All numbers are integers, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import whole_vectors
from quarry.llm.common import stored
from quarry.llm.whole_vectors import is_finite, whole_numbers
from quarry.sources.tables import read_table
from quarry.worker import ship_module

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vectors that are arranged in trees together, and parts in a leaf.
BLOCK_ROWS, LEAF = 4_096, 8
#: A table of labels with at most so many rows is broadcast.
FEW_LABELS = 100_000


class BoxTree:
    """Balanced trees over the points of several positions at once.

    ``points`` has a position, a point and a coordinate axis. Level ``l`` has 2**l boxes per
    position; ``low``, ``high``, ``count`` and ``total`` hold each level's bounds, numbers of
    points and their sums. ``order`` gives the points' numbers from left to right. Copies
    of the first point, numbered from ``size`` on, fill the last level up but count nothing.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        positions, self.size, width = points.shape
        self.depth = max(0, int(np.ceil(np.log2(max(self.size, 1) / leaf))))
        length = leaf << self.depth if self.depth else self.size
        self.order = np.broadcast_to(np.arange(length), (positions, length))
        self.points = np.concatenate([points, np.repeat(points[:, :1], length - self.size, axis=1)], axis=1)
        for level in range(self.depth):
            boxes = self.points.reshape(positions << level, -1, width)
            widest = np.argmax(boxes.max(1) - boxes.min(1), axis=1)
            along = np.take_along_axis(boxes, widest[:, None, None], axis=2)[:, :, 0]
            halves = np.argpartition(along, along.shape[1] // 2, axis=1)
            self.points = np.take_along_axis(boxes, halves[:, :, None], axis=1).reshape(positions, length, width)
            self.order = np.take_along_axis(self.order.reshape(positions << level, -1), halves, axis=1).reshape(positions, length)
        leaves = self.points.reshape(positions << self.depth, -1, width)
        real = (self.order < self.size).reshape(len(leaves), -1, 1)
        self.low, self.high = [leaves.min(1)], [leaves.max(1)]
        self.count, self.total = [real.sum(1)[:, 0]], [(leaves * real).sum(1)]
        for _ in range(self.depth):
            for levels, join in ((self.low, np.minimum), (self.high, np.maximum), (self.count, np.add), (self.total, np.add)):
                levels.insert(0, join(levels[0][::2], levels[0][1::2]))


def nearest_entries(parts: BoxTree, book: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part, ties to the lower number, with the sums and counts per entry.

    ``book`` has one entry in each leaf.
    """
    positions, _, width = parts.points.shape
    labels = np.zeros(parts.order.shape, dtype=np.int64)
    total, count = np.zeros((positions, book.size, width), dtype=np.int64), np.zeros((positions, book.size), dtype=np.int64)
    entry_points, entry_order = book.points.reshape(-1, width), book.order.ravel()
    box = entry = np.arange(positions)
    for level in range(max(parts.depth, book.depth) + 1):
        part_level, entry_level = min(level, parts.depth), min(level, book.depth)
        low, high = parts.low[part_level][box], parts.high[part_level][box]
        entry_low, entry_high = book.low[entry_level][entry], book.high[entry_level][entry]
        first = np.flatnonzero(np.r_[True, box[1:] != box[:-1]])
        group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(box)]))
        # Any entry may serve to drop others; the nearest one to the middle of the box drops most.
        known = entry_points[entry << (book.depth - entry_level)]
        off = (((low + high) // 2 - known) ** 2).sum(1)
        nearest = off == np.minimum.reduceat(off, first)[group]
        best = np.empty((len(first), width), dtype=np.int64)
        best[group[nearest]] = known[nearest]
        known = best[group]
        # How much farther the box's points are from the other box than from the known entry
        # is a concave function along each axis, so it is least at an end of the box.
        farther = lambda at: (at - np.clip(at, entry_low, entry_high)) ** 2 - (at - known) ** 2
        left = np.minimum(farther(low), farther(high)).sum(1) <= 0
        box, entry, group = box[left], entry[left], group[left]
        if entry_level == book.depth:
            alone = np.bincount(group)[group] == 1
            whole, number = box[alone], entry_order[entry[alone]]
            labels.reshape(positions << part_level, -1)[whole] = number[:, None]
            np.add.at(total, (whole >> part_level, number), parts.total[part_level][whole])
            np.add.at(count, (whole >> part_level, number), parts.count[part_level][whole])
            box, entry = box[~alone], entry[~alone]
        if level < max(parts.depth, book.depth):
            for split, other in ((part_level < parts.depth, 0), (entry_level < book.depth, 1)):
                if split:
                    sides = [box, entry]
                    sides[other] = (sides[other][:, None] * 2 + [0, 1]).ravel()
                    sides[1 - other] = np.repeat(sides[1 - other], 2)
                    box, entry = sides
            order = np.argsort(box, kind="stable")
            box, entry = box[order], entry[order]
        if not len(box):
            return labels, total, count
    leaves = parts.points.reshape(positions << parts.depth, -1, width)
    off = sum((leaves[box, :, axis] - entry_points[entry, axis, None]) ** 2 for axis in range(width))
    first = np.flatnonzero(np.r_[True, box[1:] != box[:-1]])
    ranked = np.minimum.reduceat(off * len(entry_order) + entry_order[entry, None], first, axis=0)
    box, number = box[first], ranked % len(entry_order)
    labels.reshape(positions << parts.depth, -1)[box] = number
    real = (parts.order < parts.size).reshape(len(leaves), -1)[box]
    position = np.broadcast_to((box >> parts.depth)[:, None], number.shape)
    np.add.at(total, (position[real], number[real]), leaves[box][real])
    np.add.at(count, (position[real], number[real]), 1)
    return labels, total, count


def _blocks(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded slices of the batches with their parts, ordered by position, row and component."""
    positions, _, width = books.shape
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            yield rows, whole_numbers(rows.column("embedding"), positions * width).reshape(-1, positions, width).transpose(1, 0, 2)


def _summer(books: np.ndarray) -> Callable:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, width = books.shape
        tree, total, count = BoxTree(books, 1), np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for _, parts in _blocks(batches, books):
            _, more, members = nearest_entries(BoxTree(parts, LEAF), tree)
            total, count = total + more, count + members
        place = np.repeat(np.arange(positions * entries), width)
        axis = np.tile(np.arange(width), positions * entries)
        used = np.repeat(count.ravel(), width)
        yield pa.RecordBatch.from_pydict({"place": place[used > 0], "axis": axis[used > 0],
                                          "total": total.ravel()[used > 0], "members": used[used > 0]})
    return summed


def _coder(books: np.ndarray) -> Callable:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = BoxTree(books, 1) if books.size else None
        for rows, parts in _blocks(batches, books):
            arranged = BoxTree(parts, LEAF)
            labels = np.empty_like(arranged.order)
            np.put_along_axis(labels, arranged.order, nearest_entries(arranged, tree)[0], axis=1)
            labels = labels[:, :parts.shape[1]]
            error = ((parts - np.take_along_axis(books, labels[:, :, None], axis=1)) ** 2).sum(axis=(0, 2))
            codes = pa.array([row.tobytes() for row in labels.T.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), codes, pa.array(error)],
                                             names=["vec_id", "label", "codes", "error"])
    return coded


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of positions, entries and components.

    They start as the parts of the vectors with the smallest ids. Every round moves the entries to
    the means of their parts, rounded down; entries without parts stay. There are at most 256 entries. Only sums per entry, at most
    ``parts * entries`` of them, reach the driver. Vectors are filled up with zeros to the
    longest one's length and a multiple of ``parts``.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    seeds = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    seeds = whole_numbers(pa.array([row["embedding"] for row in seeds], pa.list_(pa.float64())), parts * width)
    books = np.ascontiguousarray(seeds.reshape(-1, parts, width).transpose(1, 0, 2))
    for _ in range(rounds if books.size else 0):
        sums = (vectors.select("embedding").mapInArrow(_summer(books), "place long, axis long, total long, members long")
                .groupBy("place", "axis").agg(F.sum("total"), F.sum("members")).collect())
        place, axis, total, members = np.array(sums, dtype=np.int64).T
        books.reshape(-1, width)[place, axis] = total // members
    return books


def vector_codes(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (a byte per part) and ``error``, the squared distance between
    a vector and what its codes stand for, in whole numbers. One row for every row of ``vectors``."""
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        _coder(books), "vec_id long, label int, codes binary, error long")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows that can be compressed: their vectors are not null, nor are components, which must be finite."""
    for module in (whole_vectors.__name__, __name__):
        ship_module(module)
    return vectors.select("vec_id", F.col("label").cast("int").alias("label"), "embedding").where(is_finite(F.col("embedding")))


def decoded(codes: bytes, books: np.ndarray) -> np.ndarray:
    """The vector of whole numbers that ``codes`` stands for."""
    return books[np.arange(len(books)), np.frombuffer(codes, dtype=np.uint8)].ravel()


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with the same label (null is one)."""
    sums = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    if sums.count() <= FEW_LABELS:
        sums = F.broadcast(sums)
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding with its error and that of its label."""
    vectors = usable_vectors(read_table(spark, base, "embeddings"))
    books = learn_codebooks(vectors)
    return with_label_errors(stored(vector_codes(vectors, books), "codes")).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
