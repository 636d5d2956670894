"""Find places listed in two registers by the overlap of their outlines.

Outlines are dealt to grid cells of a size that fits them, so that each lies in four cells
at most, and to the larger cells above.  Only outlines that share a cell and whose
bounding boxes meet are compared exactly.

An exact area is summed over horizontal strips.  Strips end at every corner and at every
crossing of two edges, so within one the edges keep their order from left to right, and
the width between two of them grows evenly: strip height times the width in the middle.
Passing an edge of a ring changes inside to outside, which also settles rings that cross
themselves, in any direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.operators.current import current_facility_frame
from arealens.session import stage_table

MIN_SHARE = 0.001
#: The smallest cells are 2 ** SMALLEST degrees wide, a few hundred metres.
SMALLEST = -8
_BLOCK = 512


def ring_edges(ring: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Edges (lower x and y, upper x and y) of a closed ring of points; level ones are left out."""
    here = ring.reshape(-1, 2) - origin
    there = np.roll(here, -1, axis=0)
    up = here[:, 1] < there[:, 1]
    edges = np.hstack([np.where(up[:, None], here, there), np.where(up[:, None], there, here)])
    return edges[edges[:, 1] < edges[:, 3]]


def _x_at(edges: np.ndarray, y: np.ndarray) -> np.ndarray:
    share = (y - edges[..., 1]) / (edges[..., 3] - edges[..., 1])
    return edges[..., 0] + share * (edges[..., 2] - edges[..., 0])


def crossing_heights(edges: np.ndarray) -> np.ndarray:
    """Heights at which two edges cross."""
    heights = [np.empty(0)]
    for at in range(0, len(edges), _BLOCK):
        left, right = edges[at : at + _BLOCK, None], edges[None, at:]
        low, high = np.maximum(left[..., 1], right[..., 1]), np.minimum(left[..., 3], right[..., 3])
        i, j = np.nonzero(low < high)
        low, high, left, right = low[i, j], high[i, j], edges[at + i], edges[at + j]
        below, above = _x_at(left, low) - _x_at(right, low), _x_at(left, high) - _x_at(right, high)
        cross = below * above < 0
        below, above = below[cross], above[cross]
        heights.append(low[cross] + (high - low)[cross] * below / (below - above))
    return np.concatenate(heights)


def area_inside_all(*rings: np.ndarray) -> float:
    """Area of the points that lie inside every one of the rings' edges."""
    edges = np.vstack(rings)
    if not all(len(r) for r in rings):
        return 0.0
    heights = np.unique(np.concatenate([edges[:, 1], edges[:, 3], crossing_heights(edges)]))
    first, last = np.searchsorted(heights, edges[:, 1]), np.searchsorted(heights, edges[:, 3])
    edge = np.repeat(np.arange(len(edges)), last - first)
    strip = np.arange(len(edge)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[edge]
    x = _x_at(edges[edge], (heights[strip] + heights[strip + 1]) / 2)
    order = np.lexsort((x, strip))
    x, strip, ring = x[order], strip[order], np.repeat(np.arange(len(rings)), [len(r) for r in rings])[edge[order]]
    inside = np.ones(len(x), dtype=bool)
    for k in range(len(rings)):
        inside &= np.cumsum(ring == k) % 2 == 1
    width = np.diff(x, append=0.0)[inside]
    return float(width @ (heights[strip[inside] + 1] - heights[strip[inside]]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bounding box and area of each outline that encloses one."""
    for batch in batches:
        kept, found = [], []
        for k, outline in enumerate(batch.column(1)):
            if not outline.is_valid or len(outline) < 6 or len(outline) % 2 or outline.values.null_count:
                continue
            ring = outline.values.to_numpy()
            if not np.isfinite(ring).all():
                continue
            low, high = ring.reshape(-1, 2).min(axis=0), ring.reshape(-1, 2).max(axis=0)
            area = area_inside_all(ring_edges(ring, low))
            if area > 0:
                kept.append(k)
                found.append([*low, *high, area])
        values = np.array(found).reshape(-1, 5).T
        columns = [c.take(pa.array(kept, pa.int64())) for c in batch.columns] + [pa.array(v) for v in values]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "outline", "x0", "y0", "x1", "y1", "area"])


def measured_outlines(outlines: DataFrame) -> DataFrame:
    """``id``, ``outline``, bounding box, area and cell size (``level``) of every usable outline."""
    schema = "id bigint, outline array<double>, x0 double, y0 double, x1 double, y1 double, area double"
    level = F.ceil(F.log2(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))).cast("int")
    measured = outlines.mapInArrow(_measure, schema).withColumn("level", F.greatest(level, F.lit(SMALLEST)))
    return stage_table(outlines.sparkSession, measured, "outlines")


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level))


def _cells(outlines: DataFrame, levels: Column, name: str) -> DataFrame:
    """A row for each cell of these levels that an outline's bounding box touches."""
    box = F.struct("id", "x0", "y0", "x1", "y1").alias(name)
    level = F.col("cell_level")
    rows = outlines.select("*", F.explode(levels).alias("cell_level"))
    rows = rows.withColumn("cx", F.explode(F.sequence(_cell(F.col("x0"), level), _cell(F.col("x1"), level))))
    return rows.select(
        box, "cell_level", "cx", F.explode(F.sequence(_cell(F.col("y0"), level), _cell(F.col("y1"), level))).alias("cy")
    )


def touching_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of outlines whose bounding boxes meet, each pair once."""
    top = left.select("level").union(right.select("level")).agg(F.max("level")).first()[0]
    own, above = F.array("level"), F.when(F.col("level") < F.lit(top), F.sequence(F.col("level") + 1, F.lit(top)))
    reach = F.sequence(F.col("level"), F.lit(top))
    cells = ["cell_level", "cx", "cy"]
    pairs = _cells(left, own, "l").join(_cells(right, reach, "r"), cells).select("l", "r", *cells)
    pairs = pairs.union(_cells(left, above, "l").join(_cells(right, own, "r"), cells).select("l", "r", *cells))
    low = [F.greatest(f"l.{c}", f"r.{c}") for c in ("x0", "y0")]
    high = [F.least(f"l.{c}", f"r.{c}") for c in ("x1", "y1")]
    level = F.col("cell_level")
    # a pair may share several cells; it counts in that of the lower left corner of what the boxes share
    once = (F.col("cx") == _cell(low[0], level)) & (F.col("cy") == _cell(low[1], level))
    return pairs.where((low[0] < high[0]) & (low[1] < high[1]) & once).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        areas = []
        for left, right in zip(batch.column(3), batch.column(4)):
            a, b = left.values.to_numpy(), right.values.to_numpy()
            areas.append(area_inside_all(ring_edges(a, a[:2]), ring_edges(b, a[:2])))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(areas, pa.float64())], names=["a", "b", "smaller", "shared"])


def outline_overlaps(left: DataFrame, right: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of outlines (``id``, ``outline`` each) and the share of the smaller one that lies in both."""
    left, right = measured_outlines(left), measured_outlines(right)
    pairs = touching_boxes(left, right)
    both = pairs.join(left.select(F.col("id").alias("a"), F.col("outline").alias("l"), F.col("area").alias("la")), "a")
    both = both.join(right.select(F.col("id").alias("b"), F.col("outline").alias("r"), F.col("area").alias("ra")), "b")
    both = both.select("a", "b", F.least("la", "ra").alias("smaller"), "l", "r")
    shared = both.mapInArrow(_overlap, "a bigint, b bigint, smaller double, shared double")
    share = F.least(F.lit(1.0), F.col("shared") / F.col("smaller"))
    return shared.select("a", "b", share.alias("overlap_share")).where(F.col("overlap_share") >= min_share)


def facility_boundary_overlaps(facilities: DataFrame, sites: DataFrame) -> DataFrame:
    """Current facilities and sites of a second register that overlap: probably one place under two ids."""
    current = current_facility_frame(facilities, ["geometry_coordinates"])
    found = outline_overlaps(
        current.select("id", F.col("geometry_coordinates").alias("outline")),
        sites.select(F.col("site_id").alias("id"), "outline"),
    )
    return found.select(F.col("a").alias("id"), F.col("b").alias("site_id"), "overlap_share")
