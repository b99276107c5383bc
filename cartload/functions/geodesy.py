"""Distances on the WGS84 ellipsoid using Vincenty's inverse formula (1975), vectorized over Arrow batches."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.columns import ColumnOrName

# Pickle this module by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84: equatorial radius in metres, and flattening.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)

TOLERANCE = 1e-12
MAX_ITERATIONS = 100
SIGNIFICANT_DIGITS = 8


class _Arc(NamedTuple):
    """Great-circle arcs on the auxiliary sphere."""

    angle: np.ndarray
    # Sine and squared cosine of the azimuth at which the circle crosses the equator.
    sin_azimuth: np.ndarray
    cos2_azimuth: np.ndarray
    # Cosine of twice the angle from that crossing to the arc's midpoint.
    cos_midpoint: np.ndarray


def _divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )


def _compute_arcs(lat_sin_cos: np.ndarray, delta_lon: np.ndarray) -> _Arc:
    """Compute arcs from the reduced latitudes (as rows of sines and cosines) and the longitude difference."""
    sin_from, sin_to, cos_from, cos_to = lat_sin_cos
    to_y = cos_to * np.sin(delta_lon)
    to_x = cos_to * np.cos(delta_lon)
    sin_angle = np.hypot(to_y, cos_from * sin_to - sin_from * to_x)
    cos_angle = sin_from * sin_to + cos_from * to_x
    sin_azimuth = _divide_or_zero(cos_from * to_y, sin_angle)
    cos2_azimuth = 1 - sin_azimuth**2
    cos_midpoint = cos_angle - _divide_or_zero(2 * sin_from * sin_to, cos2_azimuth)
    return _Arc(
        np.arctan2(sin_angle, cos_angle), sin_azimuth, cos2_azimuth, cos_midpoint
    )


def _longitude_correction(arc: _Arc) -> np.ndarray:
    """Return the longitude difference on the auxiliary sphere minus that on the ellipsoid."""
    coeff_c = (
        FLATTENING
        / 16
        * arc.cos2_azimuth
        * (4 + FLATTENING * (4 - 3 * arc.cos2_azimuth))
    )
    harmonics = arc.cos_midpoint + coeff_c * np.cos(arc.angle) * (
        2 * arc.cos_midpoint**2 - 1
    )
    return (
        (1 - coeff_c)
        * FLATTENING
        * arc.sin_azimuth
        * (arc.angle + coeff_c * np.sin(arc.angle) * harmonics)
    )


def _geodesic_length(arc: _Arc) -> np.ndarray:
    u_squared = arc.cos2_azimuth * ((EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2 - 1)
    # Vincenty's series A and B, highest power first.
    a = np.polyval([-175, 320, -768, 4096, 16384], u_squared) / 16384
    b = np.polyval([-47, 74, -128, 256, 0], u_squared) / 1024
    sin_angle = np.sin(arc.angle)
    cos_midpoint = arc.cos_midpoint
    second_order = np.cos(arc.angle) * (2 * cos_midpoint**2 - 1) / 4
    third_order = cos_midpoint * (4 * sin_angle**2 - 3) * (4 * cos_midpoint**2 - 3) / 24
    return (
        POLAR_RADIUS
        * a
        * (
            arc.angle
            - sin_angle * (b * cos_midpoint + b**2 * second_order - b**3 * third_order)
        )
    )


def _to_significant_digits(metres: np.ndarray) -> np.ndarray:
    magnitude = np.floor(np.log10(metres, out=np.zeros_like(metres), where=metres > 0))
    scale = 10.0 ** (SIGNIFICANT_DIGITS - 1 - magnitude)
    return np.floor(metres * scale + 0.5) / scale


def geodesic_metres(
    from_lon: np.ndarray, from_lat: np.ndarray, to_lon: np.ndarray, to_lat: np.ndarray
) -> np.ndarray:
    """Compute distances in metres between points given in degrees.

    Return NaN for nearly antipodal points, where the iteration does not converge.
    """
    reduced_lats = np.arctan((1 - FLATTENING) * np.tan(np.radians([from_lat, to_lat])))
    lat_sin_cos = np.vstack([np.sin(reduced_lats), np.cos(reduced_lats)])
    delta_lon = np.radians(to_lon - from_lon)
    metres = np.full(len(delta_lon), np.nan)
    active_idx = np.flatnonzero(np.isfinite(delta_lon + reduced_lats.sum(axis=0)))
    sphere_lon = delta_lon[active_idx]
    for _ in range(MAX_ITERATIONS):
        arc = _compute_arcs(lat_sin_cos[:, active_idx], sphere_lon)
        next_sphere_lon = delta_lon[active_idx] + _longitude_correction(arc)
        converged = np.abs(next_sphere_lon - sphere_lon) <= TOLERANCE
        metres[active_idx[converged]] = _geodesic_length(
            _Arc(*(field[converged] for field in arc))
        )
        active_idx = active_idx[~converged]
        sphere_lon = next_sphere_lon[~converged]
        if not active_idx.size:
            break
    return _to_significant_digits(metres)


def distance_metres(
    from_lon: ColumnOrName,
    from_lat: ColumnOrName,
    to_lon: ColumnOrName,
    to_lat: ColumnOrName,
) -> Column:
    """Apply `geodesic_metres` to columns. Return null if a coordinate is null or the iteration does not converge."""

    @F.pandas_udf("double")
    def distance_udf(*coordinates: pd.Series) -> pd.Series:
        return pd.Series(
            geodesic_metres(*(column.to_numpy(float) for column in coordinates))
        )

    return distance_udf(from_lon, from_lat, to_lon, to_lat)
