"""Area calculations on the WGS84 ellipsoid for latitude zones and geodesic edges."""

from __future__ import annotations

import numpy as np

# The defining constants of WGS84: equatorial radius in metres, and flattening.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563

ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
ECCENTRICITY = ECCENTRICITY_SQUARED**0.5


def zone_area(sin_latitude: np.ndarray | float) -> np.ndarray:
    """Return the area between the equator and a latitude, in units of pi * SEMI_MAJOR_AXIS**2."""
    rational_term = sin_latitude / (1 - ECCENTRICITY_SQUARED * sin_latitude**2)
    arctanh_term = np.arctanh(ECCENTRICITY * sin_latitude) / ECCENTRICITY
    return (1 - ECCENTRICITY_SQUARED) * (rational_term + arctanh_term)


HEMISPHERE_ZONE_AREA = float(zone_area(1.0))

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(3)
# Each iteration scales the error in an edge's longitude span by the flattening (about 1/300).
_REFINEMENTS = 3


def signed_area_km2(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the signed area between the equator and the geodesic from ``start`` to ``end``.

    Summing over a closed boundary gives the area to its left. A geodesic maps to a great circle on
    the auxiliary sphere of reduced latitudes, with a slightly larger longitude span. The area is
    the spherical excess plus a small correction integral (Karney 2013, "Algorithms for geodesics").
    """
    (sin0, cos0), (sin1, cos1) = _reduced_latitude(start.imag), _reduced_latitude(
        end.imag
    )
    fraction = (_NODES[:, None] + 1) / 2
    omega = dlon = np.radians(start.real - end.real)
    for _ in range(_REFINEMENTS + 1):
        squared_chord = 2 * (1 - sin0 * sin1 - cos0 * cos1 * np.cos(omega))
        squared_radius = np.maximum(
            1 - fraction * (1 - fraction) * squared_chord, FLATTENING
        )
        sine = (sin0 + fraction * (sin1 - sin0)) / np.sqrt(squared_radius)
        step = ECCENTRICITY_SQUARED * cos0 * cos1 * np.sin(omega) / (2 * squared_radius)
        omega = dlon + _WEIGHTS @ (
            step / (1 + np.sqrt(1 - ECCENTRICITY_SQUARED * (1 - sine**2)))
        )

    t0, t1 = sin0 / (1 + cos0), sin1 / (1 + cos1)
    half_excess = np.arctan2(np.tan(omega / 2) * (t0 + t1), 1 + t0 * t1)
    # An edge at a pole has zero length but still closes the polar cap over its longitude span.
    half_excess = np.where(
        np.abs(start.imag + end.imag) == 180, dlon * sin0 / 2, half_excess
    )
    correction = _WEIGHTS @ (step * sine * _area_series_factor(sine))
    return (SEMI_MAJOR_AXIS / 1000) ** 2 * (
        HEMISPHERE_ZONE_AREA * half_excess - correction
    )


def _reduced_latitude(latitude: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sine and cosine of the reduced latitude."""
    sine = (1 - FLATTENING) * np.sin(np.radians(latitude))
    cosine = np.cos(np.radians(latitude))
    norm = np.sqrt(sine**2 + cosine**2)
    return sine / norm, np.abs(cosine) / norm


def _area_series_factor(sine: np.ndarray) -> np.ndarray:
    """Evaluate the smooth factor of the area integrand as a series in the second eccentricity."""
    ep2 = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)
    ep2_sin2 = ep2 * sine**2
    return (
        2 / 3
        - (ep2 + ep2_sin2) / 15
        + 4 / 105 * (ep2**2 + ep2 * ep2_sin2 + ep2_sin2**2)
    )
