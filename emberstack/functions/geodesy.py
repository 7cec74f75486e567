"""Cell areas of regular latitude-longitude grids, as SQL expressions."""

from __future__ import annotations

import math

from emberstack import presets


def _edges_sql(lat: str, dlat: float) -> tuple[str, str]:
    half = dlat / 2.0
    return f"sin(radians({lat} + {half!r}))", f"sin(radians({lat} - {half!r}))"


def sphere_cell_area_sql(lat: str, dlat: float = presets.TARGET_RESOLUTION,
                         dlon: float = presets.TARGET_RESOLUTION,
                         radius: float = presets.SPHERE_RADIUS) -> str:
    """SQL for the area in m2 of a cell centred on ``lat`` on a sphere: R^2 dlon (sin n - sin s)."""
    north, south = _edges_sql(lat, dlat)
    return f"({radius * radius * math.radians(dlon)!r} * ({north} - {south}))"


def wgs84_cell_area_sql(lat: str, dlat: float = presets.TARGET_RESOLUTION,
                        dlon: float = presets.TARGET_RESOLUTION,
                        semi_minor: float = presets.WGS84_SEMI_MINOR,
                        e2: float = presets.WGS84_E2) -> str:
    """SQL for the area in m2 of a cell centred on ``lat`` on the WGS84 ellipsoid.

    Uses the authalic integral b^2 dlon / 2 (f(n) - f(s)) with
    f(x) = x / (1 - e^2 x^2) + atanh(e x) / e.
    """
    e = math.sqrt(e2)

    def f(x: str) -> str:
        return f"({x} / (1.0 - {e2!r} * {x} * {x}) + atanh({e!r} * {x}) / {e!r})"

    north, south = _edges_sql(lat, dlat)
    return f"({semi_minor * semi_minor * math.radians(dlon) / 2.0!r} * ({f(north)} - {f(south)}))"
