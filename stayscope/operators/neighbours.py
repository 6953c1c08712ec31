"""Exact spatial joins, implemented as equi-joins on the cells of a 3D grid.

Points have an ``id``, a position ``at`` and non-null ``keys``; only points with equal keys are joined.
Each match contains the left point's row, the right point as the struct ``other``, and their ``chord`` distance.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.geo import AXES, chord_to_arc, chord, arc_to_chord, z_order
from stayscope.operators.keys import top_rows
from stayscope.operators.lookups import lookup_table
from stayscope.sources.scratch import materialize

_CUBE = tuple(f"_cube_{axis}" for axis in AXES)
_TIE_MARGIN_M = 0.002


def _join_on_grid(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    radius: Column,
    cell_side: Column,
) -> DataFrame:
    """Join each left point to the right rows whose ``other`` point is within ``radius``.

    If ``cell_side`` is at least twice the radius, each point probes at most eight cells.
    """
    for axis, cell_col in zip(AXES, _CUBE):
        coordinate = F.col("at")[axis]
        cell_indices = F.sequence(
            F.floor((coordinate - radius) / cell_side),
            F.floor((coordinate + radius) / cell_side),
        )
        left = left.withColumn(cell_col, F.explode(cell_indices))
        right = right.withColumn(cell_col, F.floor(F.col("other.at")[axis] / cell_side))
    # Spark's size estimates ignore exploded rows, so force a sort-merge join to prevent a broadcast.
    pairs = left.join(right.hint("merge"), [*keys, *_CUBE]).drop(*_CUBE)
    return pairs.withColumn("chord", chord(F.col("at"), F.col("other.at"))).where(
        F.col("chord") <= radius
    )


def _pack_as_other(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points.select(
        *keys,
        F.struct(*(name for name in points.columns if name not in keys)).alias("other"),
    )


def pairs_within(
    left: DataFrame, right: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Return all pairs whose chord distance is at most ``radius`` metres.

    The cost is linear as long as one side has bounded point density.
    """
    return _join_on_grid(
        left, _pack_as_other(right, keys), keys, F.lit(radius), F.lit(2 * radius)
    )


def _kth_distance_along_curve(
    batch: pa.RecordBatch, keys: Sequence[str], k: int
) -> np.ndarray:
    positions = np.column_stack([batch["at"].field(axis).to_numpy() for axis in AXES])
    group_codes = np.column_stack(
        [batch[key].dictionary_encode().indices.to_numpy() for key in keys]
    )
    max_offset = 3 * k
    distances = np.full((len(positions), 2 * max_offset), np.inf)
    for offset in range(1, max_offset + 1):
        pair_distances = np.linalg.norm(
            positions[offset:] - positions[:-offset], axis=1
        )
        pair_distances[(group_codes[offset:] != group_codes[:-offset]).any(axis=1)] = (
            np.inf
        )
        distances[offset:, offset - 1] = distances[:-offset, -offset] = pair_distances
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def _with_search_reach(
    points: DataFrame, keys: Sequence[str], k: int, max_radius: float
) -> DataFrame:
    """Add ``reach``, a search radius covering the point's ``k`` nearest neighbours, capped at ``max_radius``.

    Adjacent points on a space-filling curve are usually close, and any ``k`` of them give an upper
    bound on the true distance. A loose bound slows the search but never changes the result.
    """

    def add_search_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "reach", pa.array(_kth_distance_along_curve(batch, keys, k))
            )

    order_by = [*keys, "curve", "id"]
    indexed_points = points.select(
        *keys, "id", "at", z_order(F.col("latitude"), F.col("longitude")).alias("curve")
    )
    sorted_points = (
        indexed_points.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop("curve")
    )
    points_with_radius = sorted_points.mapInArrow(
        add_search_radius,
        sorted_points.withColumn("reach", F.lit(None).cast("double")).schema,
    )
    return points_with_radius.withColumn(
        "reach", F.least(F.col("reach") + _TIE_MARGIN_M, F.lit(max_radius))
    )


def nearest(
    points: DataFrame, keys: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within ``radius_m``, excluding itself, with their ``rank``.

    Neighbours are ranked by great-circle distance in whole millimetres, then by lowest id. Points also need
    ``latitude`` and ``longitude``. Each point uses the finest grid level that fits its search radius,
    so dense areas get small cells and few unnecessary candidates are compared.
    """
    points_with_radius = _with_search_reach(points, keys, k, arc_to_chord(radius_m))
    query_points = materialize(
        points_with_radius.withColumn("level", F.ceil(F.log2(2 * F.col("reach"))))
    )
    levels = lookup_table(
        query_points.groupBy(*keys).agg(F.collect_set("level").alias("levels"))
    )

    # Ties are broken by lowest id, so only the first k + 1 points at the same coordinates can be selected.
    eligible_points = top_rows(points, [*keys, "latitude", "longitude"], ["id"], k + 1)
    candidates = _pack_as_other(
        eligible_points.drop("latitude", "longitude"), keys
    ).join(levels, list(keys))
    candidates_by_level = candidates.select(
        *keys, "other", F.explode("levels").alias("level")
    )

    pairs = _join_on_grid(
        query_points,
        candidates_by_level,
        [*keys, "level"],
        F.col("reach"),
        F.pow(2.0, F.col("level")),
    )
    distance_mm = F.floor(chord_to_arc(F.col("chord")) * 1000 + 0.5)
    neighbour_pairs = pairs.where(F.col("id") != F.col("other.id"))
    ranked = top_rows(
        neighbour_pairs, [*keys, "id"], [distance_mm, "other.id"], k, "rank"
    )
    return ranked.select(*keys, "id", "rank", "other")
