"""Palettes against plain k-means over single pixels; the images are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from quarry.operators.palettes import lattice_seeds, strided_seeds
from quarry.plans import pixels as plans

K = 8


@pytest.fixture(scope="module")
def images():
    rng = random.Random(6)
    images = {1: [(x, y, *[rng.choice([0, 9, 60, 61, 200, 255]) for _ in "rgb"]) for x in range(9) for y in range(7)],
              2: [(x, y, 5, 5, 5) for x in range(3) for y in range(3)],  # one colour, and fewer than 32 pixels
              3: [(x, y, 9 * x, 20 * y, rng.randint(0, 30)) for x in range(12) for y in range(12)],
              4: [(0, 0, 0, 0, 0)]}
    return images


@pytest.fixture(scope="module")
def table(spark, images):
    rows = [(i, 12, 12, *pixel, 255) for i, found in images.items() for pixel in found]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "image_id long, width int, height int, x int, y int, r int, g int, b int, a int")


def off(a, b):
    return sum((p - q) ** 2 for p, q in zip(a, b))


def plain_rounds(pixels, centres):
    while True:
        members = [[] for _ in centres]
        for p in pixels:
            members[min(range(len(centres)), key=lambda i: off(p, centres[i]))].append(p)
        new = [tuple(sum(c) / len(own) for c in zip(*own)) if own else centre for own, centre in zip(members, centres)]
        shift, centres = max(map(off, new, centres)), new
        yield shift, centres


def seeds_of(table, kind):
    by_image = {}
    for row in kind(table, K).collect():
        by_image.setdefault(row.image_id, {})[row.seed_no] = (row.r / 256, row.g / 256, row.b / 256)
    return {image: [own[i] for i in range(K)] for image, own in by_image.items()}


def test_seeds(table, images):
    strided = seeds_of(table, strided_seeds)
    for image, found in images.items():
        listed = [tuple(c / 256 for c in pixel[2:]) for pixel in sorted(found)]
        assert strided[image] == [listed[j * (len(found) // K)] for j in range(K)]
    assert seeds_of(table, lattice_seeds)[4] == [(r, g, b) for r in (0, 0.5) for g in (0, 0.5) for b in (0, 0.5)]
    lattice = [(row.r, row.g, row.b) for row in lattice_seeds(table.where("image_id = 1"), 32).orderBy("seed_no").collect()]
    assert lattice == [(r, g, b) for r in (0, 64, 128, 192) for g in (0, 64, 128, 192) for b in (0, 128)]


def test_rounds_and_quality_of_every_choice(table, images):
    target = 12.0
    got = {tuple(row[:3]): row[3:] for row in plans.quantizer_report(table, K, steps=3, target=target).collect()}
    expected = {}
    for seeding, kind in (("density", plans.density_seed_table), ("strided", strided_seeds), ("lattice", lattice_seeds)):
        for image, seeds in seeds_of(table, kind).items():
            pixels, left = [tuple(c / 256 for c in pixel[2:]) for pixel in images[image]], {"still", "steps", "snr"}
            for number, (shift, centres) in enumerate(plain_rounds(pixels, seeds), 1):
                noise = sum(math.sqrt(min(off(p, c) for c in centres)) for p in pixels)
                snr = sum(math.sqrt(off(p, (0, 0, 0))) for p in pixels) / noise if noise else None
                ended = {"still": shift <= 0.001, "steps": number == 3, "snr": snr is None or snr >= target or shift == 0}
                for stop in [stop for stop in left if ended[stop]]:
                    expected[image, seeding, stop] = (number, snr)
                    left.remove(stop)
                if not left:
                    break
    assert got.keys() == expected.keys() and len(got) == 36
    for key, (number, snr) in expected.items():
        assert got[key][0] == number and got[key][1] == (snr and pytest.approx(snr)), key


def test_repainted_pixels(table, images):
    got = {(row.image_id, row.x, row.y): (row.r, row.g, row.b, row.a) for row in plans.quantize(table, K).collect()}
    for image, seeds in seeds_of(table, plans.density_seed_table).items():
        pixels = {pixel[:2]: tuple(c / 256 for c in pixel[2:]) for pixel in images[image]}
        centres = next(centres for shift, centres in plain_rounds(list(pixels.values()), seeds) if shift <= 0.001)
        for place, pixel in pixels.items():
            nearest = min(centres, key=lambda c: off(pixel, c))
            assert got[image, *place] == (*[int(c * 256) for c in nearest], 255)
    assert len(got) == sum(map(len, images.values()))
