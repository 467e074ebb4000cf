"""Encoded images as a pixel table.

:func:`read_pixels` reads a folder of PNG, JPEG, BMP or GIF files with Spark's image source.
:func:`decode_files` takes a table that holds the bytes of PNG files. Both return
:data:`PIXELS`: one row per pixel, and for a file that cannot be decoded one row without a
pixel whose ``problem`` says why. Pixels leave in strips, so a large image is held once.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.worker import ship_module

ship_module(__name__)

PIXELS = "image_id long, path string, width int, height int, x int, y int, r int, g int, b int, a int, problem string"
PIXELS_PER_BATCH = 100_000
SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Samples per pixel of the PNG colour types: grey, RGB, palette, grey with alpha, RGBA.
SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(content: bytes) -> dict[bytes, bytes]:
    """The data of a PNG file by chunk type, chunks of one type joined."""
    found: dict[bytes, list[bytes]] = {}
    at = len(SIGNATURE)
    while b"IEND" not in found:
        if at + 12 > len(content):
            raise ValueError("incomplete file")
        size, kind = struct.unpack_from(">I4s", content, at)
        data = content[at + 8:at + 8 + size]
        if content[at + 8 + size:at + 12 + size] != struct.pack(">I", zlib.crc32(kind + data)):
            raise ValueError("damaged or incomplete file")
        found.setdefault(kind, []).append(data)
        at += 12 + size
    return {kind: b"".join(parts) for kind, parts in found.items()}


def _unfiltered(rows: np.ndarray, step: int) -> np.ndarray:
    """Undo the prediction of each row (its first byte says which) from the pixel to the left, ``step`` bytes back, and the row above."""
    above = np.zeros(rows.shape[1] - 1, dtype=np.uint8)
    out = np.empty((len(rows), len(above)), dtype=np.uint8)
    for number, row in enumerate(rows):
        kind, line = row[0], row[1:]
        if kind == 1:
            line = np.cumsum(line.reshape(-1, step), axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            line = line + above
        elif kind in (3, 4):
            up, done = [0] * step + above.tolist(), [0] * step
            for at, value in enumerate(line.tolist()):
                left, over, corner = done[at], up[at + step], up[at]
                if kind == 3:
                    guess = (left + over) // 2
                else:
                    guess = min((left, over, corner), key=lambda near: abs(left + over - corner - near))
                done.append((value + guess) & 255)
            line = np.array(done[step:], dtype=np.uint8)
        elif kind:
            raise ValueError("unknown row filter")
        out[number] = above = line
    return out


def decode_png(content: bytes | None) -> np.ndarray:
    """A PNG file's pixels as an array of height x width x RGBA. Raises ``ValueError`` for
    anything else than a complete PNG with 8 bits per channel that is not interlaced."""
    if not content:
        raise ValueError("no content")
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    parts = _chunks(content)
    width, height, bits, colour, _, _, interlaced = struct.unpack(">IIBBBBB", parts[b"IHDR"])
    if bits != 8 or interlaced or colour not in SAMPLES:
        raise ValueError("unsupported kind of PNG")
    step = SAMPLES[colour]
    data = np.frombuffer(zlib.decompress(parts[b"IDAT"]), dtype=np.uint8)
    values = _unfiltered(data.reshape(height, 1 + width * step), step).reshape(height, width, step)
    if colour == 3:
        palette = np.full((256, 4), 255, dtype=np.uint8)
        colours = np.frombuffer(parts[b"PLTE"], dtype=np.uint8).reshape(-1, 3)
        palette[:len(colours), :3] = colours
        alpha = np.frombuffer(parts.get(b"tRNS", b""), dtype=np.uint8)
        palette[:len(alpha), 3] = alpha
        return palette[values[:, :, 0]]
    opaque = np.full((height, width, 1), 255, dtype=np.uint8)
    shown = values[:, :, :1].repeat(3, axis=2) if step < 3 else values[:, :, :3]
    return np.concatenate([shown, values[:, :, -1:] if step in (2, 4) else opaque], axis=2)


def _pixel_rows(image_id: int, path: str, rgba: np.ndarray) -> Iterator[pd.DataFrame]:
    height, width = rgba.shape[:2]
    step = max(1, PIXELS_PER_BATCH // width)
    for top in range(0, height, step):
        strip = rgba[top:top + step]
        y, x = np.indices(strip.shape[:2])
        yield pd.DataFrame({"image_id": image_id, "path": path, "width": width, "height": height, "x": x.ravel(), "y": y.ravel() + top,
                            **{name: strip[:, :, k].ravel().astype(np.int32) for k, name in enumerate("rgba")}, "problem": None})


def _unreadable(image_id: int, path: str, problem: str) -> pd.DataFrame:
    names = [field.split()[0] for field in PIXELS.split(", ")]
    return pd.DataFrame([[image_id, path, *[None] * (len(names) - 3), problem]], columns=names, dtype=object)


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for image_id, path, content in batch.itertuples(index=False):
            try:
                rgba = decode_png(content)
            except (ValueError, KeyError, struct.error, zlib.error) as problem:
                yield _unreadable(image_id, path, str(problem))
            else:
                yield from _pixel_rows(image_id, path, rgba)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for image_id, path, width, height, samples, data in batch.itertuples(index=False):
            if width < 1:
                yield _unreadable(image_id, path, "not an image")
                continue
            values = np.frombuffer(data, dtype=np.uint8).reshape(height, width, samples)
            shown = values.repeat(3, axis=2) if samples == 1 else values[:, :, 2::-1]  # stored as blue, green, red
            opaque = np.full((height, width, 1), 255, dtype=np.uint8)
            yield from _pixel_rows(image_id, path, np.concatenate([shown, values[:, :, 3:] if samples == 4 else opaque], axis=2))


def decode_files(files: DataFrame) -> DataFrame:
    """The pixels of PNG files given as ``file_id``, ``path`` and ``content``, whatever their names end in."""
    return files.select("file_id", "path", "content").mapInPandas(_decode, PIXELS)


def read_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """The pixels of all images in a folder. An image's id is the number at the end of its
    file name, or a hash of the path when the name has none."""
    images = spark.read.format("image").load(folder).select("image.*")
    # Spark gives the origin as an address, in which a blank is %20.
    number = F.nullif(F.regexp_extract(F.url_decode("origin"), r"([0-9]+)\.[^./]+$", 1), F.lit("")).try_cast("long")
    return images.select(F.coalesce(number, F.xxhash64("origin")).alias("image_id"), "origin", "width", "height", "nChannels",
                         "data").mapInPandas(_unpack, PIXELS)


def read_image_folder(spark: SparkSession, base: str) -> DataFrame:
    """The pixel table of all stored image files, unreadable files included."""
    return decode_files(read_table(spark, base, "image_files"))
