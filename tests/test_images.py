"""Decoding of images that the tests encode themselves, damaged ones included."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np
import pytest

from quarry.sources.images import decode_files, decode_png, read_pixels


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def _filtered(line: list[int], above: list[int], kind: int, step: int) -> list[int]:
    out = []
    for at, value in enumerate(line):
        left, over = line[at - step] if at >= step else 0, above[at]
        corner = above[at - step] if at >= step else 0
        near = left + over - corner
        paeth = left if abs(near - left) <= min(abs(near - over), abs(near - corner)) else \
            over if abs(near - over) <= abs(near - corner) else corner
        out.append((value - (0, left, over, (left + over) // 2, paeth)[kind]) % 256)
    return out


def png(values: np.ndarray, colour: int, *extra: bytes) -> bytes:
    """A PNG whose rows use the five row filters in turn."""
    height, width, step = values.shape
    rows, above = b"", [0] * (width * step)
    for number, row in enumerate(values.reshape(height, -1).tolist()):
        rows += bytes([number % 5, *_filtered(row, above, number % 5, step)])
        above = row
    data = zlib.compress(rows)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)) + b"".join(extra)
            + _chunk(b"IDAT", data[:20]) + _chunk(b"IDAT", data[20:]) + _chunk(b"IEND", b""))


def _noise(*shape: int) -> np.ndarray:
    return np.random.default_rng(1).integers(0, 256, shape, dtype=np.uint8)


def test_every_colour_type_and_row_filter():
    rgba = _noise(11, 7, 4)
    assert (decode_png(png(rgba, 6)) == rgba).all()
    assert (decode_png(png(rgba[:, :, :3], 2))[:, :, :3] == rgba[:, :, :3]).all()
    grey = decode_png(png(rgba[:, :, :2], 4))
    assert (grey[:, :, 2] == rgba[:, :, 0]).all() and (grey[:, :, 3] == rgba[:, :, 1]).all()
    palette, chosen = _noise(5, 3), _noise(6, 4, 1) % 5
    shown = decode_png(png(chosen, 3, _chunk(b"PLTE", palette.tobytes())))
    assert (shown[:, :, :3] == palette[chosen[:, :, 0]]).all() and (shown[:, :, 3] == 255).all()


def test_unreadable_files_are_reported(spark):
    good = png(_noise(3, 2, 4), 6)
    # made-up damage: cut off, a changed byte, an error page, nothing
    contents = [good, good[:len(good) // 2], good[:60] + b"?" + good[61:], b"404 not found", b"", None]
    files = spark.createDataFrame(list(enumerate(["a"] * len(contents))), "file_id long, path string")
    stored = spark.createDataFrame([(k, c) for k, c in enumerate(contents)], "file_id long, content binary")
    rows = decode_files(files.join(stored, "file_id")).collect()
    assert sum(r.image_id == 0 and r.problem is None for r in rows) == 6
    assert sorted(r.image_id for r in rows if r.problem) == [1, 2, 3, 4, 5]
    assert all(r.x is None and r.r is None for r in rows if r.problem)


def test_folder_gives_the_same_pixels(spark):
    folder, rgba = tempfile.mkdtemp(prefix="quarry-images-"), _noise(5, 9, 4)
    for name, content in (("scan 12.png", png(rgba, 6)), ("broken 3.png", b"made-up text in place of an image")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    rows = read_pixels(spark, folder).collect()
    assert [r.image_id for r in rows if r.problem] == [3]
    found = {(r.y, r.x): (r.r, r.g, r.b, r.a) for r in rows if not r.problem}
    assert found == {(y, x): tuple(rgba[y, x].tolist()) for y in range(5) for x in range(9)}
    assert {(r.image_id, r.width, r.height) for r in rows if not r.problem} == {(12, 9, 5)}


def test_only_complete_pngs_decode():
    with pytest.raises(ValueError):
        decode_png(b"\x89PNG\r\n\x1a\n")
