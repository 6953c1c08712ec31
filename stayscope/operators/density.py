"""Exact density-based clustering (DBSCAN) without enumerating all neighbour pairs.

Follows the grid method of Gan and Tao, "DBSCAN Revisited" (2015). Cells are small enough that all
points in a cell are neighbours, so a cell's count alone can establish that it is dense. Two cells
are connected as soon as one pair of neighbours is found between them.

Points have an ``id``, a position ``at`` and non-null ``keys``; each key is clustered independently.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.geo import (
    AXES,
    min_box_distance,
    chord,
    arc_to_chord,
    grid_cell,
)
from stayscope.operators.components import connected_components
from stayscope.operators.keys import top_rows
from stayscope.operators.lookups import lookup_table
from stayscope.operators.neighbours import pairs_within
from stayscope.sources.scratch import materialize

LEAF_POINTS = 16


def _cell_side(radius: float) -> float:
    """Return the side length of a cube whose diagonal is just under ``radius``."""
    return 0.999 * radius / math.sqrt(3)


def _with_grid_cell(points: DataFrame, cell_side: float) -> DataFrame:
    return points.withColumn("cell", grid_cell(F.col("at"), cell_side))


def _cell_bounding_boxes(
    points: DataFrame, keys: Sequence[str], cell_side: float
) -> DataFrame:
    """Compute each cell's ``size``, bounding box and representative point (lowest ``id`` and its position)."""
    position = F.col("at")
    boxes = (
        _with_grid_cell(points, cell_side)
        .groupBy(*keys, "cell")
        .agg(
            F.count("*").alias("size"),
            F.min("id").alias("id"),
            F.struct(
                *(F.min_by(position[axis], "id").alias(axis) for axis in AXES)
            ).alias("at"),
            F.struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias(
                "low"
            ),
            F.struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias(
                "high"
            ),
        )
    )
    return materialize(
        boxes.select(*keys, F.struct(*boxes.columns[len(keys) :]).alias("box"))
    )


def _classify_box_pairs(
    pairs: DataFrame, keys: Sequence[str], radius: float, leaf_points: int
) -> DataFrame:
    """Prune box pairs more than ``radius`` apart and label the rest as link, compare or split."""
    box_a, box_b = F.col("box_a"), F.col("box_b")
    step = (
        F.when(chord(box_a["at"], box_b["at"]) <= radius, "link")
        .when(F.least(box_a["size"], box_b["size"]) <= leaf_points, "compare")
        .otherwise("split")
    )
    cell_cols = box_a["cell"].alias("cell_a"), box_b["cell"].alias("cell_b")
    nearby_pairs = pairs.where(min_box_distance(box_a, box_b) <= radius)
    return materialize(
        nearby_pairs.select(*keys, "a", "b", *cell_cols, step.alias("step"))
    )


def _join_both_cells(
    pairs: DataFrame, cell_values: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Expand each pair to the cross product of its cells' values, as ``<value_col>_a`` and ``<value_col>_b``."""
    for suffix in "ab":
        renamed = cell_values.select(
            *keys,
            F.col("cell").alias(f"cell_{suffix}"),
            F.col(value_col).alias(f"{value_col}_{suffix}"),
        )
        pairs = pairs.join(renamed, [*keys, f"cell_{suffix}"])
    return pairs


def _cell_links(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    radius: float,
    leaf_points: int,
) -> DataFrame:
    """Return edges between cells with points within ``radius``; ``a`` and ``b`` are the cells' lowest ids.

    Representative points or bounding boxes resolve most pairs. Points are compared pairwise only if one
    cell has at most ``leaf_points``. Otherwise both are subdivided and only nearby subcells are checked.
    """
    cell_side = _cell_side(radius)
    centre = F.struct(
        *(
            ((F.col("box.low")[axis] + F.col("box.high")[axis]) / 2).alias(axis)
            for axis in AXES
        )
    )
    box_centres = boxes.withColumn("at", centre)
    candidates = pairs_within(box_centres, box_centres, keys, 2 * radius).selectExpr(
        *keys, "box.id AS a", "other.box.id AS b", "box AS box_a", "other.box AS box_b"
    )
    candidates = candidates.where(F.col("a") < F.col("b"))
    edges = candidates.select(*keys, "a", "b").limit(0)
    while True:
        pairs = _classify_box_pairs(candidates, keys, radius, leaf_points)
        point_pairs = _join_both_cells(
            pairs.where(F.col("step") == "compare"),
            _with_grid_cell(points, cell_side),
            keys,
            "at",
        )
        matched_pairs = point_pairs.where(
            chord(F.col("at_a"), F.col("at_b")) <= radius
        ).select(*edges.columns)
        new_edges = (
            pairs.where(F.col("step") == "link")
            .select(*edges.columns)
            .union(matched_pairs)
        )
        new_edges = materialize(new_edges.distinct())
        edges = edges.union(new_edges)
        unresolved_pairs = pairs.where(F.col("step") == "split").join(
            new_edges, edges.columns, "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return edges
        subcells = _cell_bounding_boxes(points, keys, cell_side / 2).withColumn(
            "cell", grid_cell(F.col("box.at"), cell_side)
        )
        candidates = _join_both_cells(unresolved_pairs, subcells, keys, "box")
        cell_side /= 2


def chain_clusters(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Assign each point a single-linkage ``cluster``: the lowest id reachable in hops of at most ``radius_m``."""
    chord_radius = arc_to_chord(radius_m)
    cell_side = _cell_side(chord_radius)
    boxes = _cell_bounding_boxes(points, keys, cell_side)
    components = connected_components(
        _cell_links(points, boxes, keys, chord_radius, leaf_points), keys
    )
    cells = boxes.select(*keys, "box.cell", F.col("box.id").alias("node")).join(
        components, [*keys, "node"], "left"
    )
    labels = cells.select(*keys, "cell", F.coalesce("root", "node").alias("cluster"))
    return (
        _with_grid_cell(points, cell_side)
        .join(lookup_table(labels), [*keys, "cell"])
        .select(*keys, "id", "cluster")
    )


def _sparse_points(
    points: DataFrame, keys: Sequence[str], radius: float, min_points: int
) -> DataFrame:
    """Return points with fewer than ``min_points`` neighbours, each with its full neighbour list.

    Rows per cell, position and neighbourhood are capped at ``min_points``, which is enough to establish density.
    """
    cell_keys = [*keys, "cell"]
    capped_points = top_rows(
        _with_grid_cell(points, _cell_side(radius)), cell_keys, ["id"], min_points
    )
    capped_points = capped_points.withColumn(
        "_count", F.count("*").over(Window.partitionBy(*cell_keys))
    )
    sparse_cell_points = capped_points.where(F.col("_count") < min_points).select(
        *keys, "id", "at"
    )
    candidate_neighbours = top_rows(points, [*keys, "at"], ["id"], min_points)
    pairs = pairs_within(sparse_cell_points, candidate_neighbours, keys, radius).select(
        *keys, "id", F.col("other.id").alias("neighbour")
    )
    capped_pairs = top_rows(pairs, [*keys, "id"], ["neighbour"], min_points)
    neighbourhoods = capped_pairs.groupBy(*keys, "id").agg(
        F.collect_list("neighbour").alias("neighbours")
    )
    return neighbourhoods.where(F.size("neighbours") < min_points)


def density_clusters(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    min_points: int,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Assign each point a ``role`` (core, border or noise) and a ``cluster``, which is null for noise.

    A core point has at least ``min_points`` neighbours within ``radius_m``, including itself. A cluster is
    labelled with its lowest core id, and a border point takes the lowest label among its core neighbours.
    """
    points = materialize(points.select(*keys, "id", "at"))
    point_keys = [*keys, "id"]
    non_core_points = materialize(
        _sparse_points(points, keys, arc_to_chord(radius_m), min_points)
    )
    core_points = materialize(points.join(non_core_points, point_keys, "left_anti"))
    core_labels = materialize(chain_clusters(core_points, keys, radius_m, leaf_points))

    neighbour_pairs = non_core_points.select(
        *point_keys, F.explode("neighbours").alias("neighbour")
    )
    neighbour_pairs = neighbour_pairs.join(
        core_labels.withColumnRenamed("id", "neighbour"), [*keys, "neighbour"], "left"
    )
    non_core_labels = neighbour_pairs.groupBy(*point_keys).agg(
        F.min("cluster").alias("cluster")
    )
    non_core_role = F.when(F.col("cluster").isNull(), "noise").otherwise("border")
    return core_labels.withColumn("role", F.lit("core")).unionByName(
        non_core_labels.withColumn("role", non_core_role)
    )
