"""Conversions between WGS84 degrees and the cylindrical equal-area projection.

Uses the ellipsoidal formulas from Snyder (1987), chapter 10.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    atan2,
    atanh,
    cos,
    degrees,
    format_string,
    greatest,
    least,
    lit,
    radians,
    raise_error,
    sin,
    sqrt,
    tan,
    transform,
    when,
)

from seaquilt.functions.geometry import WGS84, geometry, n_vertices, ring_edges, vertex
from seaquilt.kernels.ellipsoid import (
    ECCENTRICITY,
    HEMISPHERE_ZONE_AREA,
    SEMI_MAJOR_AXIS,
)
from seaquilt.kernels.ellipsoid import ECCENTRICITY_SQUARED as E2

EQUAL_AREA = "+proj=cea +lat_ts=45 +ellps=WGS84"
STANDARD_PARALLEL = 45.0

_PARALLEL = math.radians(STANDARD_PARALLEL)
_SCALE = math.cos(_PARALLEL) / math.sqrt(1 - E2 * math.sin(_PARALLEL) ** 2)
_METRES_PER_DEGREE = math.radians(SEMI_MAJOR_AXIS * _SCALE)
_METRES_PER_ZONE_AREA = SEMI_MAJOR_AXIS / (2 * _SCALE)

# Coefficients of sin 2b, sin 4b and sin 6b in the series from authalic latitude b to geodetic.
_LATITUDE_SERIES = (
    E2 / 3 + 31 * E2**2 / 180 + 517 * E2**3 / 5040,
    23 * E2**2 / 360 + 251 * E2**3 / 3780,
    761 * E2**3 / 45360,
)


def reproject(geom: Column, target_crs: str = WGS84) -> Column:
    """Reproject each vertex to ``target_crs``. Vertices in an unknown CRS fail the job."""
    conversions = {WGS84: (EQUAL_AREA, _to_degrees), EQUAL_AREA: (WGS84, _to_metres)}
    if target_crs not in conversions:
        raise ValueError(f"unknown coordinate system: {target_crs}")
    source_crs, convert = conversions[target_crs]
    return (
        when(geom.isNull() | (geom.crs == target_crs), geom)
        .when(
            geom.crs == source_crs,
            geometry(geom.kind, _transform_vertices(geom.coords, convert), target_crs),
        )
        .when(n_vertices(geom) == 0, geometry(geom.kind, geom.coords, target_crs))
        .otherwise(
            raise_error(format_string("unknown coordinate system: %s", geom.crs))
        )
    )


def equal_area_to_degrees(
    coords: Column,
    standard_parallel: Column,
    central_meridian: Column,
    false_easting: Column,
    false_northing: Column,
) -> Column:
    """Convert cylindrical equal-area coordinates to degrees, given the projection parameters."""
    angle = radians(standard_parallel)
    scale_ratio = cos(angle) / sqrt(1 - E2 * sin(angle) ** 2) / _SCALE

    def to_default_projection(place: Column) -> Column:
        x = (
            place.x - false_easting
        ) / scale_ratio + central_meridian * _METRES_PER_DEGREE
        return vertex(x, (place.y - false_northing) * scale_ratio)

    return _transform_vertices(
        _transform_vertices(coords, to_default_projection), _to_degrees
    )


def zone_area(latitude: Column) -> Column:
    """Return the area from the equator to a latitude, in units of pi * semi-major axis squared."""
    sin_lat = sin(radians(latitude))
    return (1 - E2) * (
        sin_lat / (1 - E2 * sin_lat * sin_lat)
        + atanh(ECCENTRICITY * sin_lat) / ECCENTRICITY
    )


def latitude_band_km2(south: Column, north: Column) -> Column:
    """Return the area between two parallels per degree of longitude."""
    return (
        (zone_area(north) - zone_area(south))
        * _METRES_PER_ZONE_AREA
        * _METRES_PER_DEGREE
        / 1e6
    )


def dense_ring_area_km2(ring: Column) -> Column:
    """Return the area of a counter-clockwise ring whose edges span about a degree or less.

    Each edge adds its spherical excess on the authalic sphere, corrected for the area between the
    great circle and geodesic. For longer edges, use :func:`~seaquilt.functions.shapes.polygon_km2`.
    """

    def to_authalic_sphere(place: Column) -> Column:
        return vertex(radians(place.x), asin(zone_area(place.y) / HEMISPHERE_ZONE_AREA))

    def add_edge(acc: Column, edge: Column) -> Column:
        dlon = edge.x0 - edge.x1
        t0 = tan(edge.y0 / 2)
        t1 = tan(edge.y1 / 2)
        scaled_dlon = cos(edge.y0) * cos(edge.y1) * dlon
        correction = (
            scaled_dlon
            * (sin(edge.y0) + sin(edge.y1))
            * ((edge.y1 - edge.y0) ** 2 + scaled_dlon * dlon)
        )
        return (
            acc + atan2(tan(dlon / 2) * (t0 + t1), 1 + t0 * t1) + E2 / 48 * correction
        )

    edges = transform(array(transform(ring, to_authalic_sphere)), ring_edges)[0]
    return (
        (SEMI_MAJOR_AXIS / 1000) ** 2
        * HEMISPHERE_ZONE_AREA
        * aggregate(edges, lit(0.0), add_edge)
    )


def _transform_vertices(coords: Column, convert: Callable[[Column], Column]) -> Column:
    return transform(
        coords,
        lambda polygon: transform(polygon, lambda ring: transform(ring, convert)),
    )


def _to_metres(place: Column) -> Column:
    return vertex(
        place.x * _METRES_PER_DEGREE, zone_area(place.y) * _METRES_PER_ZONE_AREA
    )


def _to_degrees(place: Column) -> Column:
    sin_authalic_lat = place.y / (_METRES_PER_ZONE_AREA * HEMISPHERE_ZONE_AREA)
    authalic_lat = asin(least(greatest(sin_authalic_lat, lit(-1.0)), lit(1.0)))
    terms = (
        coeff * sin(2 * k * authalic_lat)
        for k, coeff in enumerate(_LATITUDE_SERIES, start=1)
    )
    return vertex(place.x / _METRES_PER_DEGREE, degrees(sum(terms, authalic_lat)))
