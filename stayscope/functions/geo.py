"""Positions and distances on a spherical Earth.

A position is a struct of Earth-centred Cartesian coordinates (x, y, z) in metres. Euclidean (chord)
distance increases monotonically with great-circle distance, so a 3D grid supports neighbour
search without special handling for the antimeridian or the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
_Z_ORDER_BITS = 31


def position(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def _vector_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def chord(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two positions, in metres."""
    return _vector_norm(*(point_a[axis] - point_b[axis] for axis in AXES))


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the minimum chord distance between two bounding boxes, each a struct of ``low`` and ``high`` corners."""
    gaps = (
        F.greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    return _vector_norm(*gaps)


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * F.asin(chord_m / (2 * EARTH_RADIUS_M))


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def grid_cell(point: Column, cell_size_m: Column | float) -> Column:
    """Return the indices of the cubic grid cell, ``cell_size_m`` metres wide, that contains a position."""
    return F.struct(*(F.floor(point[axis] / cell_size_m).alias(axis) for axis in AXES))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a Z-order (Morton) sort key that interleaves the coordinates' bits to preserve spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing a binary string as base 4 inserts a zero bit between adjacent bits.
        return F.conv(
            F.bin(F.floor(degrees / 360 * (2**_Z_ORDER_BITS - 1))), 4, 10
        ).cast("bigint")

    return 2 * spread_bits(latitude + 90) + spread_bits(longitude + 180)
