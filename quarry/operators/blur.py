"""Box blur over a pixel table.

The square mean is separable: a range window along x produces per-row sums
and counts, and a range window along y adds those up, so each pixel reads
2 * (2r + 1) values instead of (2r + 1)**2. Sums and counts are carried through
both passes and divided once at the end, so no rounding happens in between.
Windows are keyed by (image, row) and then (image, column), so a task never
holds more than one row or column of one image at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANNELS = ["r", "g", "b", "a"]


def box_blur(pixels: DataFrame, radius: int, channels: list[str] = CHANNELS,
             y_range: tuple[int, int] | None = None) -> DataFrame:
    """Mean of each channel over the (2r+1)^2 square clipped at the image edge,
    truncated toward zero. ``y_range=(lo, hi)`` returns only rows lo <= y < hi
    of the result (a strip), still reading the neighbours outside it."""
    wx = Window.partitionBy("image_id", "y").orderBy("x").rangeBetween(-radius, radius)
    rows = pixels.select("image_id", "x", "y",
                         *[F.sum(c).over(wx).alias(f"_s_{c}") for c in channels],
                         F.count(F.lit(1)).over(wx).alias("_n"))
    if y_range is not None:
        lo, hi = y_range
        rows = rows.where((F.col("y") >= lo - radius) & (F.col("y") < hi + radius))
    wy = Window.partitionBy("image_id", "x").orderBy("y").rangeBetween(-radius, radius)
    cols = rows.select("image_id", "x", "y",
                       *[F.sum(f"_s_{c}").over(wy).alias(f"_s_{c}") for c in channels],
                       F.sum("_n").over(wy).alias("_n"))
    if y_range is not None:
        cols = cols.where((F.col("y") >= y_range[0]) & (F.col("y") < y_range[1]))
    return cols.select("image_id", "x", "y",
                       *[F.expr(f"_s_{c} div _n").cast("int").alias(c) for c in channels])
