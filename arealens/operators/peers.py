"""Compare each area with the areas most like it, found without comparing all pairs.

Areas are points of thirteen standardised indicators.  Several trees cut the points into
leaves of similar size, each by other random planes; near neighbours are likely to share
a leaf in at least one tree.  Within a leaf all distances are exact.  The planes come from
a sample of fixed size, but every area is put into a leaf of every tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.columns import LABEL, MODEL_FEATURES
from arealens.operators.components import standardize
from arealens.session import stage_table

PEERS = 10
TREES = 16
LEAF_AREAS = 800
#: Areas from which planes are chosen; they bound the number of leaves to an eighth of this.
SAMPLE = 32_768
_BLOCK = 256


def grow_tree(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Planes (direction, offset) of a tree with 2 ** depth leaves; node k has children 2 k + 1 and 2 k + 2."""
    planes, offsets = np.zeros((2**depth - 1, points.shape[1])), np.zeros(2**depth - 1)
    members = {0: np.arange(len(points))}
    for node in range(2**depth - 1):
        own = members.pop(node)
        direction = rng.normal(size=points.shape[1])
        if len(own) > 1:  # towards another point, so that planes follow the spread of the points
            a, b = points[rng.choice(own, 2, replace=False)]
            direction = a - b if (a != b).any() else direction
        values = points[own] @ direction
        planes[node], offsets[node] = direction, np.median(values) if len(own) else 0.0
        members[2 * node + 1], members[2 * node + 2] = own[values <= offsets[node]], own[values > offsets[node]]
    return planes, offsets


def leaves_of(points: np.ndarray, planes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each point's leaf in a tree."""
    node = np.zeros(len(points), dtype=np.int64)
    while len(planes) and node[0] < len(planes):
        node = 2 * node + 1 + ((points * planes[node]).sum(axis=1) > offsets[node])
    return node


def _into_leaves(trees: list[tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            for k, tree in enumerate(trees):
                leaf = [pa.array(np.full(len(points), k)), pa.array(leaves_of(points, *tree))]
                yield pa.RecordBatch.from_arrays([*leaf, *batch.columns], names=["tree", "leaf", *batch.schema.names])

    return run


def _nearest(count: int):
    """The nearest areas of each leaf's areas, by distance and code, itself among them."""

    def run(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("FIPS")
        points = leaf["point"].combine_chunks().flatten().to_numpy().reshape(leaf.num_rows, -1)
        asking = np.flatnonzero(leaf["copy"].to_numpy() == 1)
        nearest, distances = [np.empty((0, min(count, len(points))), int)], [np.empty((0, min(count, len(points))))]
        for at in range(0, len(asking), _BLOCK):
            squares = np.zeros((len(asking[at : at + _BLOCK]), len(points)))
            for k in range(points.shape[1]):
                squares += (points[asking[at : at + _BLOCK], k, None] - points[None, :, k]) ** 2
            order = np.argsort(squares, axis=1, kind="stable")[:, :count]
            nearest.append(order)
            distances.append(np.sqrt(np.take_along_axis(squares, order, axis=1)))
        near = np.concatenate(nearest)
        offsets = pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32())
        names = leaf.column("FIPS").take(pa.array(near.ravel())).combine_chunks()
        rates = leaf.column("rate").take(pa.array(near.ravel())).combine_chunks()
        peers = pa.StructArray.from_arrays([pa.array(np.concatenate(distances).ravel()), names, rates], ["distance", "peer_fips", "peer_rate"])
        return pa.table({"FIPS": leaf.column("FIPS").take(pa.array(asking)), "peers": pa.ListArray.from_arrays(offsets, peers)})

    return run


def peer_area_rates(
    observations: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL,
    peers: int = PEERS, leaf_areas: int = LEAF_AREAS, trees: int = TREES,
) -> DataFrame:
    """Each area's rate beside those of its nearest areas in standardised indicators.

    Of areas with equal indicators only the first ``peers`` + 1 by code can be anyone's
    peers, so only these are searched; the others take over what their first one found.
    """
    spark = observations.sparkSession
    areas = stage_table(spark, observations, "observations")
    z = standardize(areas, features, ["FIPS", F.col(label).alias("rate")])
    placed = z.select("FIPS", "rate", F.array(*(F.col(f"z_{f}") + 0.0 for f in features)).alias("point"))
    copy = F.row_number().over(Window.partitionBy("point").orderBy("FIPS"))
    points = stage_table(spark, placed.withColumn("copy", copy).where(F.col("copy") <= peers + 1), "peer-points")
    sample = points.orderBy(F.xxhash64("FIPS"), "FIPS").limit(SAMPLE).select("point").toPandas()["point"]
    sample = np.array(sample.tolist()).reshape(-1, len(features))
    depth = max(0, int(np.ceil(np.log2(max(points.count(), 1) / leaf_areas))))
    depth = min(depth, int(np.log2(max(len(sample), 8) / 8)))
    rng = np.random.default_rng(13)
    grown = [grow_tree(sample, depth, rng) for _ in range(trees if depth else 1)]
    schema = "tree bigint, leaf bigint, FIPS string, rate double, point array<double>, copy int"
    leaves = points.select("FIPS", "rate", "point", "copy").mapInArrow(_into_leaves(grown), schema)
    peer = "struct<distance: double, peer_fips: string, peer_rate: double>"
    near = leaves.groupBy("tree", "leaf").applyInArrow(_nearest(peers + 1), f"FIPS string, peers array<{peer}>")
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("peers")))), 1, peers + 1)
    near = near.groupBy(F.col("FIPS").alias("first")).agg(merged.alias("peers"))
    first = placed.groupBy("point").agg(F.min("FIPS").alias("first"))
    known = placed.join(first, "point").join(near, "first")
    others = F.slice(F.filter("peers", lambda p: p["peer_fips"] != F.col("FIPS")), 1, peers)
    return known.select("FIPS", F.col("rate").alias(LABEL), F.posexplode(others).alias("at", "peer")).select(
        "FIPS", LABEL, (F.col("at") + 1).cast("bigint").alias("rank"), "peer.peer_fips", "peer.distance", "peer.peer_rate"
    )
