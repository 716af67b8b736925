"""Directions and distances on a spherical Earth. Vectors are structs of x, y and z."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def unit_vector() -> dict[str, Column]:
    """Return the Cartesian components of the unit vector for (``lon``, ``lat``)."""
    lat, lon = radians("lat"), radians("lon")
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def sum_unit_vectors() -> Column:
    """Sum the (``lon``, ``lat``) unit vectors in a group."""
    return struct(
        *(F.sum(component).alias(axis) for axis, component in unit_vector().items())
    )


def centre_of_mass(weight: Column) -> Column:
    """Return a group's weighted mean unit vector, with null components if it has no weight."""
    components = unit_vector().items()
    return struct(
        *(
            try_divide(F.sum(c * weight), F.sum(weight)).alias(axis)
            for axis, c in components
        )
    )


def extent_km() -> Column:
    """Return a group's largest range on any axis, a lower bound on its max pairwise distance."""
    components = unit_vector().values()
    return EARTH_RADIUS_KM * greatest(*(F.max(c) - F.min(c) for c in components))


def length(vector: Column) -> Column:
    return sqrt(_dot(vector, vector))


def latitude(vector: Column) -> Column:
    return degrees(atan2(vector.z, hypot(vector.x, vector.y)))


def longitude(vector: Column) -> Column:
    return degrees(atan2(vector.y, vector.x))


def gyration_km(centre: Column) -> Column:
    """Return the RMS distance of points from their :func:`centre_of_mass`, rounded to the metre."""
    return F.round(EARTH_RADIUS_KM * sqrt(F.abs(1 - _dot(centre, centre))), 3)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two vectors, which need not be normalized."""
    x = a.y * b.z - a.z * b.y
    y = a.z * b.x - a.x * b.z
    z = a.x * b.y - a.y * b.x
    return EARTH_RADIUS_KM * atan2(sqrt(x * x + y * y + z * z), _dot(a, b))


def max_longitude_offset(from_lat: Column, to_lat: Column, radius_km: Column) -> Column:
    """Return the max longitude offset at ``to_lat`` within ``radius_km`` of a ``from_lat`` point.

    The result is in degrees, or null if that parallel is entirely outside the radius.
    """
    hav_remainder = _haversine(radius_km / EARTH_RADIUS_KM) - _haversine(
        radians(to_lat - from_lat)
    )
    hav_dlon = hav_remainder / (cos(radians(from_lat)) * cos(radians(to_lat)))
    return when(hav_remainder >= 0, degrees(2 * asin(sqrt(least(hav_dlon, lit(1.0))))))


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)


def _dot(a: Column, b: Column) -> Column:
    return a.x * b.x + a.y * b.y + a.z * b.z
