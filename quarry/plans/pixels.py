"""Raster images as pixel tables: blur, packing, colour statistics, storage and
colour quantization.

An image is one row per pixel (image_id, width, height, x, y, r, g, b, a).
Per-image work is keyed by image (and by row or column where windows are
used), so images are processed in parallel. Colour quantization is in
:mod:`quarry.operators.palettes`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.pixels import clamp, pack_argb, pack_rgba
from quarry.operators.blur import box_blur as blur_op
from quarry.operators.palettes import lattice_seeds, repainted_colours, run_lengths, strided_seeds
from quarry.session import scratch_path
from quarry.sources.tables import read_table

RADIUS = 3
COLOURS = 32
CELLS = 8           # cells per channel in the density grid
CELL_STEP = 32      # cell width in channel units
QUANT_ROUNDS = 100  # images settle well before; bounds a run whose centres keep moving
QUANT_ETA = 0.001


def _pixels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pixels")


def box_blur(spark: SparkSession, base: str, radius: int = RADIUS) -> DataFrame:
    return blur_op(_pixels(spark, base), radius)


def pixel_packing(spark: SparkSession, base: str) -> DataFrame:
    p = _pixels(spark, base)
    r, g, b, a = (clamp(F.col(c)) for c in "rgba")
    return p.select("image_id", "x", "y", pack_rgba(r, g, b, a).alias("rgba"), pack_argb(r, g, b, a).alias("argb"))


def distinct_colors(spark: SparkSession, base: str) -> DataFrame:
    return _pixels(spark, base).groupBy("image_id", "r", "g", "b").agg(F.count(F.lit(1)).alias("pixels"))


def rasters(pixels: DataFrame) -> DataFrame:
    """One row per image with its packed RGBA pixels in row-major order."""
    packed = pack_rgba(*(clamp(F.col(c)) for c in "rgba"))
    cells = pixels.select("image_id", "width", "height", F.struct("y", "x", packed.alias("v")).alias("px"))
    return (cells.groupBy("image_id", "width", "height")
            .agg(F.array_sort(F.collect_list("px")).alias("px"))
            .select("image_id", "width", "height", F.transform("px", lambda p: p["v"]).alias("data")))


def write_rasters(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store one raster row per image in a new parquet folder and read it back."""
    path = path or scratch_path(spark, "rasters")
    rasters(_pixels(spark, base)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _cell_members(col: str) -> F.Column:
    """Cell numbers (0..7) whose inclusive bounds R/255 <= v/256 <= (R+32)/255 hold v.

    In integers, cell i holds v when 8192 * i <= 255 * v <= 8192 * (i + 1), so
    the cells are the integers between 255 v / 8192 - 1 and 255 v / 8192
    (division by a power of two is exact in doubles).
    """
    scaled = F.col(col).cast("double") * 255.0 / float(256 * CELL_STEP)
    hi = F.least(F.floor(scaled), F.lit(CELLS - 1)).cast("int")
    lo = F.greatest(F.ceil(scaled - 1.0), F.lit(0)).cast("int")
    return F.sequence(lo, hi)


def density_seed_table(pixels: DataFrame, k: int = COLOURS) -> DataFrame:
    """Seed colours per image, spread by how densely pixels fill the colour cells.

    Each pixel joins every cell containing it; a cell with m of an image's n
    pixels contributes c = floor(3 k m / n) of them at positions i * floor(m / c)
    of its own (x, y) order; seed j is entry floor(j * s / k) of the cells'
    contributions listed in cell order, s being their total.
    """
    spark = pixels.sparkSession
    px = pixels.select("image_id", "x", "y", "r", "g", "b")
    n = px.groupBy("image_id").agg(F.count(F.lit(1)).alias("n"))
    member = (px.withColumn("cr", F.explode(_cell_members("r")))
              .withColumn("cg", F.explode(_cell_members("g")))
              .withColumn("cb", F.explode(_cell_members("b")))
              .withColumn("cell", (F.col("cr") * CELLS + F.col("cg")) * CELLS + F.col("cb")))
    w = Window.partitionBy("image_id", "cell").orderBy("x", "y")
    member = member.withColumn("i", F.row_number().over(w) - 1)
    m = member.groupBy("image_id", "cell").agg(F.count(F.lit(1)).alias("m"))
    cells = (m.join(n, "image_id")
             .withColumn("c", F.floor(F.lit(3 * k) * F.col("m") / F.col("n")).cast("long"))
             .where(F.col("c") >= 1)
             .withColumn("stride", F.floor(F.col("m") / F.col("c")).cast("long")))
    before = Window.partitionBy("image_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("offset", F.coalesce(F.sum("c").over(before), F.lit(0)))
             .withColumn("s", F.sum("c").over(Window.partitionBy("image_id"))))
    # An image of fewer than 3k pixels can ask for more colours than a cell has: its first pixel then fills all places.
    step = F.greatest("stride", F.lit(1))
    place = F.col("offset") + F.floor(F.col("i") / step)
    places = F.when(F.col("stride") == 0, F.sequence(F.col("offset"), F.col("offset") + F.col("c") - 1)).otherwise(F.array(place))
    picked = (member.join(cells.select("image_id", "cell", "c", "stride", "offset", "s"), ["image_id", "cell"])
              .where((F.col("i") % step == 0) & (F.col("i") < F.greatest(F.col("c") * F.col("stride"), F.lit(1))))
              .withColumn("slot", F.explode(places)))
    seeds = (cells.select("image_id", "s").distinct()
             .select("image_id", "s", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("seed_no"))
             .withColumn("slot", F.floor(F.col("seed_no") * F.col("s") / F.lit(k)).cast("long")))
    return (seeds.join(picked.select("image_id", F.col("slot").cast("long").alias("slot"), "r", "g", "b"),
                       ["image_id", "slot"])
            .select("image_id", F.col("seed_no").cast("int").alias("seed_no"), "r", "g", "b"))


def density_seeds(spark: SparkSession, base: str, k: int = COLOURS) -> DataFrame:
    return density_seed_table(_pixels(spark, base), k)


def quantize(pixels: DataFrame, k: int = COLOURS, rounds: int = QUANT_ROUNDS, eta: float = QUANT_ETA) -> DataFrame:
    """Repaint every pixel with the colour of its cluster (alpha 255).

    Points are colours scaled by 1/256, weighted by their pixel count; seeds
    come from :func:`density_seed_table`. An image's rounds end when none of its centres
    moves by more than ``eta`` (squared), or after ``rounds`` rounds.
    """
    repainted = repainted_colours(pixels, density_seed_table(pixels, k), eta, rounds)
    return (pixels.join(repainted, ["image_id", "r", "g", "b"])
            .select("image_id", "x", "y", *[F.col(f"new_{c}").alias(c) for c in "rgb"], F.lit(255).alias("a")))


def quantizer_report(pixels: DataFrame, k: int = COLOURS, steps: int = 5, target: float = 40.0) -> DataFrame:
    """How many rounds each choice of starting colours and stop rule takes, and how near the palette then is."""
    kinds = {"density": density_seed_table, "strided": strided_seeds, "lattice": lattice_seeds}
    seeds = [seeds_of(pixels, k).select("image_id", "seed_no", "r", "g", "b", F.lit(name).alias("seeding")) for name, seeds_of in kinds.items()]
    return run_lengths(pixels, reduce(DataFrame.union, seeds), QUANT_ETA, steps, target)


def quantize_colors(spark: SparkSession, base: str) -> DataFrame:
    return quantize(_pixels(spark, base))


def compare_quantizers(spark: SparkSession, base: str) -> DataFrame:
    return quantizer_report(_pixels(spark, base))


# DuckDB statements over a view named pixels.
BOX_BLUR_SQL = """
SELECT p.image_id, p.x, p.y,
       CAST(trunc(SUM(q.r) / COUNT(*)) AS INTEGER) AS r, CAST(trunc(SUM(q.g) / COUNT(*)) AS INTEGER) AS g,
       CAST(trunc(SUM(q.b) / COUNT(*)) AS INTEGER) AS b, CAST(trunc(SUM(q.a) / COUNT(*)) AS INTEGER) AS a
FROM pixels p JOIN pixels q
  ON q.image_id = p.image_id AND q.x BETWEEN p.x - 3 AND p.x + 3 AND q.y BETWEEN p.y - 3 AND p.y + 3
GROUP BY p.image_id, p.x, p.y
"""
PIXEL_PACKING_SQL = """
SELECT image_id, x, y,
  CAST(least(greatest(r,0),255) AS BIGINT) * 16777216 + least(greatest(g,0),255) * 65536 + least(greatest(b,0),255) * 256 + least(greatest(a,0),255) AS rgba,
  CAST(least(greatest(a,0),255) AS BIGINT) * 16777216 + least(greatest(r,0),255) * 65536 + least(greatest(g,0),255) * 256 + least(greatest(b,0),255) AS argb
FROM pixels
"""
DISTINCT_COLORS_SQL = """
SELECT image_id, r, g, b, CAST(COUNT(*) AS BIGINT) AS pixels FROM pixels GROUP BY 1, 2, 3, 4
"""
WRITE_RASTERS_SQL = """
SELECT image_id, width, height,
       list(CAST(r AS BIGINT) * 16777216 + g * 65536 + b * 256 + a ORDER BY y, x) AS data
FROM pixels GROUP BY 1, 2, 3
"""
DENSITY_SEEDS_SQL = """
WITH px AS (SELECT image_id, x, y, r, g, b, COUNT(*) OVER (PARTITION BY image_id) AS n FROM pixels),
cells AS (SELECT ci * 64 + cj * 8 + ck AS cell, ci * 32 AS lo_r, cj * 32 AS lo_g, ck * 32 AS lo_b
          FROM range(8) a(ci), range(8) b(cj), range(8) c(ck)),
mem AS (SELECT px.*, cell, row_number() OVER (PARTITION BY image_id, cell ORDER BY x, y) - 1 AS i,
               COUNT(*) OVER (PARTITION BY image_id, cell) AS m
        FROM px JOIN cells ON 256 * lo_r <= 255 * r AND 255 * r <= 256 * (lo_r + 32)
                         AND 256 * lo_g <= 255 * g AND 255 * g <= 256 * (lo_g + 32)
                         AND 256 * lo_b <= 255 * b AND 255 * b <= 256 * (lo_b + 32)),
cc AS (SELECT DISTINCT image_id, cell, m, n, CAST(floor(96 * m / n) AS BIGINT) AS c FROM mem),
cs AS (SELECT image_id, cell, c, CAST(m // c AS BIGINT) AS stride,
              COALESCE(SUM(c) OVER (PARTITION BY image_id ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
              SUM(c) OVER (PARTITION BY image_id) AS s
       FROM cc WHERE c >= 1),
picked AS (SELECT mem.image_id, cs.off + mem.i // cs.stride AS slot, r, g, b, cs.s
           FROM mem JOIN cs USING (image_id, cell)
           WHERE mem.i % cs.stride = 0 AND mem.i // cs.stride < cs.c)
SELECT image_id, CAST(j AS INTEGER) AS seed_no, r, g, b
FROM picked, range(32) t(j)
WHERE slot = floor(j * s / 32)
"""
