"""Hard negatives: rows of another label that an anchor scores almost as high as its own.

The score of two rows is the inner product of their vectors as whole numbers. Anchors
and rows meet in tiles whose products are computed by Strassen's recursion, seven
multiplications in place of eight; with integers its additions are exact. Two passes
are made: the first finds every anchor's best rows of the same label (its positives),
the second the best rows of other labels inside each positive's window of scores.

The table is cut into stripes and the anchors into blocks. A task holds one block and
reads its stripe in tiles, keeping only the best few rows per anchor or window in a
heap. Heaps of several stripes merge by the same rule. Neither labels nor vectors decide
where a row goes, so a label may have any share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import whole_vectors
from quarry.llm.common import stored
from quarry.llm.whole_vectors import is_finite, whole_numbers
from quarry.worker import ship_module

POSITIVES = NEGATIVES = 5
#: A negative scores at least this percentage of the positive's score, and at most all of it.
LEAST_PERCENT = 80
#: Rows of a stripe and anchors of a block in large tables; small tables get up to MIN_STRIPES stripes.
STRIPE_ROWS, BLOCK_ANCHORS, MIN_STRIPES = 1_000_000, 65_536, 32
TILE_ANCHORS, TILE_ROWS = 256, 2_048
#: Below this side the additions of Strassen's recursion take longer than the multiplication that they save.
LEAF = 32


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The matrix product of two integer matrices; odd sides are filled up with zeros.

    Blocks with a side of at most ``leaf`` are multiplied directly.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        even = strassen(np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2))), leaf)
        return even[:rows, :columns]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22, leaf)
    lower = strassen(a21 + a22, b11, leaf)
    right = strassen(a11, b12 - b22, leaf)
    left = strassen(a22, b21 - b11, leaf)
    upper = strassen(a11 + a12, b22, leaf)
    return np.block([[both + left - upper + strassen(a12 - a22, b21 + b22, leaf), right + upper],
                     [lower + left, both - lower + right + strassen(a21 - a11, b11 + b12, leaf)]])


def _exact_kind(a: np.ndarray, b: np.ndarray, inner: int) -> type:
    """The number type for multiplying vectors of ``inner`` components: doubles where they are exact, as they multiply much faster.

    A level of Strassen's recursion at most doubles the components and halves their number, and adds up to
    four products, so no sum in it exceeds 16 * inner ** 2 * |a| * |b|. Doubles hold whole numbers up to 2 ** 53.
    """
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b)]
    return np.float64 if 16 * inner ** 2 * largest[0] * largest[1] <= 2 ** 53 else np.int64


class Heaps:
    """The best ``k`` rows of every slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k, self.slot = k, np.empty(0, dtype=np.int64)
        self.ids, self.scores = self.slot, self.slot
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def merge(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in further rows. ``least`` is then the score that a slot's next row must reach."""
        if not len(slot):
            return
        slot, ids, scores = (np.concatenate(both) for both in ((self.slot, slot), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, slot))
        place = np.arange(len(order)) - np.searchsorted(slot[order], slot[order])
        order, place = order[place < self.k], place[place < self.k]
        self.slot, self.ids, self.scores = slot[order], ids[order], scores[order]
        last = place == self.k - 1
        self.least[self.slot[last]] = self.scores[last]


class _Block:
    """A block of anchors, as it is read, and the heaps of every tile of them."""

    def __init__(self, k: int):
        self.k, self.parts, self.heaps = k, [], []

    def add_anchors(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: pa.Array) -> None:
        self.parts.append((ids, labels, vectors, limits.to_pylist()))

    def close(self) -> None:
        """Bring the anchors into one matrix. A slot belongs to a positive if there are limits, else to an anchor."""
        width = max((part[2].shape[1] for part in self.parts), default=0)
        fill = lambda vectors: np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        self.ids = np.concatenate([part[0] for part in self.parts])
        self.labels = np.concatenate([part[1] for part in self.parts])
        self.vectors = np.concatenate([fill(part[2]) for part in self.parts])
        limits = [limit for part in self.parts for limit in part[3]]
        self.windows = None
        if any(limits):
            self.windows = np.full((len(limits), max(map(len, filter(None, limits)))), -1)  # no score lies in the window of -1
            for row, own in enumerate(limits):
                self.windows[row, :len(own or ())] = own or ()
        slots = 1 if self.windows is None else self.windows.shape[1]
        self.heaps = [Heaps(len(self.ids[start:start + TILE_ANCHORS]) * slots, self.k) for start in range(0, len(self.ids), TILE_ANCHORS)]

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score a tile of rows with all anchors and keep the best."""
        width = max(self.vectors.shape[1], vectors.shape[1])
        if width > self.vectors.shape[1]:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))
        kind = _exact_kind(self.vectors, vectors, width)
        across = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).T.astype(kind, order="C")
        for number, heaps in enumerate(self.heaps):
            tile = slice(number * TILE_ANCHORS, (number + 1) * TILE_ANCHORS)
            scores = strassen(self.vectors[tile].astype(kind), across).astype(np.int64)
            same = self.labels[tile, None] == labels[None, :]
            if self.windows is None:
                anchor, row = np.nonzero(same & (self.ids[tile, None] != ids[None, :]) & (scores >= heaps.least[:, None]))
                heaps.merge(anchor, ids[row], scores[anchor, row])
                continue
            top = self.windows[tile]
            least = np.maximum(-(-LEAST_PERCENT * top // 100), heaps.least.reshape(top.shape))
            # the whole tile is searched once, for rows between an anchor's lowest and highest bound
            anchor, row = np.nonzero(~same & (scores <= top.max(axis=1)[:, None]) & (scores >= least.min(axis=1)[:, None]))
            near = scores[anchor, row]
            for k in range(top.shape[1]):
                fits = (near <= top[anchor, k]) & (near >= least[anchor, k])
                heaps.merge(anchor[fits] * top.shape[1] + k, ids[row[fits]], near[fits])

    def result(self) -> pa.RecordBatch:
        slots = 1 if self.windows is None else self.windows.shape[1]
        slot, ids, scores = (np.concatenate([getattr(heaps, name) for heaps in self.heaps]) for name in ("slot", "ids", "scores"))
        anchor = np.concatenate([number * TILE_ANCHORS + heaps.slot // slots for number, heaps in enumerate(self.heaps)])
        found = (self.ids[anchor], slot % slots, ids, scores)
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], names=["anchor_id", "slot", "vec_id", "score"])


def _best_per_cell(k: int) -> Callable:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, block, last = None, None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(name)) for name in ("cell", "is_row", "vec_id")], axis=1)
            before = np.concatenate([keys[:1] - 1 if last is None else last, keys[:-1]])
            batch = batch.filter(pa.array((keys != before).any(axis=1)))  # of rows with one id the first counts
            last = keys[-1:] if len(keys) else last
            kinds = np.stack([np.asarray(batch.column(name)) for name in ("cell", "is_row")], axis=1)
            cuts = np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(kinds)]):
                for at in range(start, end, TILE_ROWS):
                    tile = batch.slice(at, min(TILE_ROWS, end - at))
                    if cell != kinds[at, 0]:
                        if block and block.heaps:
                            yield block.result()
                        cell, block = kinds[at, 0], _Block(k)
                    ids, labels = np.asarray(tile.column("vec_id")), np.asarray(tile.column("label"))
                    vectors = whole_numbers(tile.column("embedding"))
                    if not kinds[at, 1]:
                        block.add_anchors(ids, labels, vectors, tile.column("limits"))
                    elif block.parts:
                        if not block.heaps:
                            block.close()
                        block.meet(ids, labels, vectors)
        if block and block.heaps:
            yield block.result()
    return best


def _best_rows(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], k: int) -> DataFrame:
    """``anchor_id``, ``slot``, ``vec_id``, ``score`` and ``rank`` of the best ``k`` rows of every slot."""
    n_anchors, n_rows = sizes
    stripes = max(n_rows // STRIPE_ROWS, min(MIN_STRIPES, n_rows // TILE_ROWS), 1)
    blocks = max(-(-n_anchors // BLOCK_ANCHORS), 1)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["is_row", "vec_id", "label", "embedding", "limits"]
    cells = (anchors.withColumn("is_row", F.lit(0)).withColumn("block", own(blocks)).withColumn("stripe", every(stripes))
             .select((F.col("stripe") * blocks + F.col("block")).alias("cell"), *columns)
             .union(rows.withColumn("is_row", F.lit(1)).withColumn("limits", F.lit(None)).withColumn("stripe", own(stripes))
                    .withColumn("block", every(blocks)).select((F.col("stripe") * blocks + F.col("block")).alias("cell"), *columns)))
    found = (cells.repartition(stripes * blocks, "cell").sortWithinPartitions("cell", "is_row", "vec_id", "label", "embedding")
             .mapInArrow(_best_per_cell(k), "anchor_id long, slot long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, asked: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Up to ``negatives`` rows for each of the ``positives`` best rows of every anchor.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``embedding``; ``asked`` selects the
    anchors. Rows with a null id or label, or whose vector is null or has a component that is null
    or not finite, take no part. Of rows with the same id one counts. Shorter vectors are filled
    up with zeros. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without a negative have no row.
    """
    for module in (whole_vectors.__name__, __name__):
        ship_module(module)
    usable = (vectors.where(is_finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
              .select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.coalesce(asked, F.lit(False)).alias("asked")))
    sizes = usable.agg(F.count(F.when(F.col("asked"), 1)), F.count(F.lit(1))).first()
    rows, anchors = usable.drop("asked"), usable.where("asked").drop("asked")
    found = stored(_best_rows(anchors.withColumn("limits", F.lit(None).cast("array<long>")), rows, sizes, positives), "positives")
    limits = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda own: own["score"]).alias("limits"))
    best = _best_rows(anchors.join(limits, "vec_id"), rows, sizes, negatives)
    pairs = found.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (best.join(pairs, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
