"""Colour palettes: k-means on the colours of each image.

Spark reduces an image to its distinct colours and their numbers of pixels and brings them
together with the seed colours. An image has at most 256**3 colours, so all its rounds run
in one task, without a job per round, and end when that image is done. Sums are those of
whole channel values, so centres that no colour has entered or left stay exactly where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.worker import ship_module

ship_module(__name__)

CHANNELS = ["r", "g", "b"]
#: Colours that are compared with all centres at once.
STEP = 65_536


def strided_seeds(pixels: DataFrame, k: int) -> DataFrame:
    """``k`` colours at equal strides through an image's pixels, column by column."""
    image = Window.partitionBy("image_id")
    placed = (pixels.select("image_id", "r", "g", "b", (F.row_number().over(image.orderBy("x", "y")) - 1).alias("place"),
                            F.floor(F.count(F.lit(1)).over(image) / k).alias("stride")))
    seeds = F.sequence(F.lit(0), F.lit(k - 1))
    wanted = F.when(F.col("stride") == 0, F.when(F.col("place") == 0, seeds)).when(
        (F.col("place") % F.col("stride") == 0) & (F.col("place") < F.col("stride") * k), F.array((F.col("place") / F.col("stride")).cast("int")))
    return placed.select("image_id", F.explode(wanted).alias("seed_no"), "r", "g", "b")


def lattice_seeds(pixels: DataFrame, k: int) -> DataFrame:
    """``k`` colours spread evenly over a cubic lattice, the same for every image."""
    side = next(n for n in range(1, k + 1) if n ** 3 >= k)
    steps = range(0, side * (256 // side), 256 // side)
    lattice = [(r, g, b) for r in steps for g in steps for b in steps]
    chosen = F.array(*[F.array(*map(F.lit, lattice[j * len(lattice) // k])) for j in range(k)])
    return (pixels.select("image_id").distinct().select("image_id", F.posexplode(chosen).alias("seed_no", "colour"))
            .select("image_id", "seed_no", *[F.col("colour")[j].alias(c) for j, c in enumerate("rgb")]))


def nearest(colours: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every colour, ties to the lower number, and its squared distance."""
    near, off = np.empty(len(colours), dtype=np.int64), np.empty(len(colours))
    for start in range(0, len(colours), STEP):
        part = slice(start, start + STEP)
        all_off = sum((colours[part, c, None] - centres[None, :, c]) ** 2 for c in range(3))
        near[part] = all_off.argmin(1)
        off[part] = np.take_along_axis(all_off, near[part, None], axis=1)[:, 0]
    return near, off


def rounds(colours: np.ndarray, pixels: np.ndarray, centres: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
    """After every round: the largest squared distance that a centre moved, the centres, and what
    :func:`nearest` then gives. A centre without colours stays."""
    near, off = nearest(colours, centres)
    while True:
        count = np.bincount(near, pixels, len(centres))[:, None]
        total = np.stack([np.bincount(near, pixels * colours[:, c] * 256, len(centres)) for c in range(3)], axis=1)
        moved = np.where(count > 0, total / np.maximum(count, 1) / 256, centres)
        shift, centres = ((moved - centres) ** 2).sum(1).max(), moved
        near, off = nearest(colours, centres)
        yield shift, centres, near, off


def _per_image(pixels: DataFrame, seeds: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to every image's distinct colours (with ``pixels``, their number) and its seeds."""
    colours = pixels.groupBy("image_id", *CHANNELS).agg(F.count(F.lit(1)).alias("pixels"))
    seeds = seeds.toDF(*seeds.columns)  # columns of its own, as both come from the same pixels
    return colours.groupBy("image_id").cogroup(seeds.groupBy("image_id")).applyInPandas(work, schema)


def _values(frame: pd.DataFrame) -> np.ndarray:
    return frame[CHANNELS].to_numpy(dtype=np.float64) / 256


def repainted_colours(pixels: DataFrame, seeds: DataFrame, eta: float, most: int) -> DataFrame:
    """Every colour of every image with ``new_r``, ``new_g`` and ``new_b``, the centre of its cluster.

    An image's rounds end when none of its centres moves by more than ``eta`` (squared),
    or after ``most`` rounds. Without seeds the colours stay.
    """
    def repaint(colours: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        new = colours[CHANNELS].to_numpy()
        if len(start) and len(colours):
            for number, (shift, centres, near, _) in enumerate(rounds(_values(colours), colours["pixels"].to_numpy(), _values(start.sort_values("seed_no"))), 1):
                if shift <= eta or number == most:
                    break
            new = np.clip(np.floor(centres * 256), 0, 255).astype(np.int32)[near]
        return colours[["image_id", *CHANNELS]].assign(new_r=new[:, 0], new_g=new[:, 1], new_b=new[:, 2])

    return _per_image(pixels, seeds, repaint, "image_id long, r int, g int, b int, new_r int, new_g int, new_b int")


def run_lengths(pixels: DataFrame, seeds: DataFrame, eta: float, steps: int, target: float) -> DataFrame:
    """For every image and ``seeding``, three ways to stop: ``stop``, ``rounds`` and the quality ``snr`` there.

    ``still`` stops after the first round that moves no centre by more than ``eta`` (squared),
    ``steps`` after a fixed number of rounds, and ``snr`` after the first one that reaches
    ``target`` or moves nothing. The ratio is the sum of all pixels' colour lengths over their
    distances to the nearest centre, null without any distance. The three share their rounds.
    """
    def measure(colours: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        rows, values, count = [], _values(colours), colours["pixels"].to_numpy()
        sound = (np.sqrt((values ** 2).sum(1)) * count).sum()
        for seeding, start in starts.sort_values("seed_no").groupby("seeding"):
            found = {}
            for number, (shift, _, _, off) in enumerate(rounds(values, count, _values(start)), 1):
                noise = (np.sqrt(off) * count).sum()
                snr = sound / noise if noise else None
                ended = {"still": shift <= eta, "steps": number == steps, "snr": shift == 0 or snr is None or snr >= target}
                found = {stop: (number, snr) for stop, now in ended.items() if now} | found
                if len(found) == len(ended):
                    break
            rows += [(colours["image_id"].iloc[0], seeding, stop, *at) for stop, at in found.items()]
        return pd.DataFrame(rows, columns=["image_id", "seeding", "stop", "rounds", "snr"])

    return _per_image(pixels, seeds, measure, "image_id long, seeding string, stop string, rounds int, snr double")
