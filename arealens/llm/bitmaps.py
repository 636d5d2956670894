"""Bitmaps of fixed size that tell tasks which hashes occur elsewhere.

A bitmap holds every hash it was made of, and few others.  With more hashes than bits
it lets more others through, so what it lets through is joined or compared afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def bitmap_of(values: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for the ``place`` of each row."""
    parts = values.groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")
    )
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), dtype=np.uint8)
    for part in parts.collect():
        bitmap[part["part"]] = np.frombuffer(part["bits"], dtype=np.uint8)
    return bitmap.ravel()


def place_of(value: str) -> Column:
    """A hash's place in the bitmap."""
    return F.shiftrightunsigned(value, 64 - FILTER_BITS)


def is_set(bitmap: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
