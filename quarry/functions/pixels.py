"""Pixel channel packing and clamping as integer column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(c: Column, low: int = 0, high: int = 255) -> Column:
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def pack(c1: Column, c2: Column, c3: Column, c4: Column) -> Column:
    """Four 8-bit channels into one non-negative 32-bit word held in a bigint."""
    return (F.shiftleft(c1.cast("long"), 24) + F.shiftleft(c2.cast("long"), 16)
            + F.shiftleft(c3.cast("long"), 8) + c4.cast("long"))


def pack_rgba(r: Column, g: Column, b: Column, a: Column) -> Column:
    return pack(r, g, b, a)


def pack_argb(r: Column, g: Column, b: Column, a: Column) -> Column:
    return pack(a, r, g, b)


def unpack(word: Column, index: int) -> Column:
    """Channel ``index`` (0 = highest byte) of a packed word."""
    return F.shiftrightunsigned(word, 8 * (3 - index)).bitwiseAND(F.lit(255)).cast("int")
