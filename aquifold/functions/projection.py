"""Column expressions for converting between Lambert-93 metres and WGS84 degrees.

Lambert-93 is a Lambert conformal conic on the GRS80 ellipsoid (Snyder, *Map Projections: A Working
Manual*, 1987). Its datum agrees with WGS84 to within a metre, so no datum shift is applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName, as_column

LAMBERT_93 = 2154
WGS84 = 4326

# Lambert-93 projection parameters: ellipsoid, standard parallels, origin and false origin.
_SEMI_MAJOR_AXIS = 6_378_137.0
_FLATTENING = 1 / 298.257222101
_SOUTH_PARALLEL, _NORTH_PARALLEL = 44.0, 49.0
_ORIGIN_LONGITUDE, _ORIGIN_LATITUDE = 3.0, 46.5
_FALSE_EASTING = 700_000.0
_FALSE_NORTHING = 6_600_000.0

_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))


def _isometric_latitude(degrees: float) -> float:
    sine = math.sin(math.radians(degrees))
    return math.atanh(sine) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sine)


def _parallel_radius(degrees: float) -> float:
    angle = math.radians(degrees)
    return (
        _SEMI_MAJOR_AXIS
        * math.cos(angle)
        / math.sqrt(1 - (_ECCENTRICITY * math.sin(angle)) ** 2)
    )


def _latitude_series(n: float) -> tuple[float, ...]:
    """Return the series coefficients for converting conformal latitude ``chi`` to geodetic latitude.

    They multiply ``sin(2 * chi)`` through ``sin(8 * chi)``; ``n`` is the third flattening.
    """
    return (
        2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4,
        7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4,
        56 / 15 * n**3 - 136 / 35 * n**4,
        4279 / 630 * n**4,
    )


_CONE_CONSTANT = math.log(
    _parallel_radius(_SOUTH_PARALLEL) / _parallel_radius(_NORTH_PARALLEL)
) / (_isometric_latitude(_NORTH_PARALLEL) - _isometric_latitude(_SOUTH_PARALLEL))
_EQUATOR_RADIUS = (
    _parallel_radius(_SOUTH_PARALLEL)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH_PARALLEL))
)
_POLE_NORTHING = _FALSE_NORTHING + _EQUATOR_RADIUS * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(_ORIGIN_LATITUDE)
)
_LATITUDE_SERIES = _latitude_series(_FLATTENING / (2 - _FLATTENING))


def to_lambert93(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> tuple[Column, Column]:
    """Convert WGS84 longitude and latitude in degrees to Lambert-93 easting and northing in metres."""
    sine = F.sin(F.radians(latitude))
    isometric = F.atanh(sine) - F.atanh(sine * _ECCENTRICITY) * _ECCENTRICITY
    radius = F.exp(isometric * -_CONE_CONSTANT) * _EQUATOR_RADIUS
    angle = F.radians(as_column(longitude) - _ORIGIN_LONGITUDE) * _CONE_CONSTANT
    return _FALSE_EASTING + radius * F.sin(angle), _POLE_NORTHING - radius * F.cos(
        angle
    )


def to_wgs84(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Convert Lambert-93 coordinates to WGS84 longitude and latitude in degrees."""
    east = as_column(x) - _FALSE_EASTING
    south = _POLE_NORTHING - as_column(y)
    conformal = F.atan(
        F.sinh(F.ln(F.hypot(east, south) / _EQUATOR_RADIUS) / -_CONE_CONSTANT)
    )
    latitude = conformal
    for order, coefficient in enumerate(_LATITUDE_SERIES, start=1):
        latitude = latitude + F.sin(conformal * (2 * order)) * coefficient
    return F.degrees(
        F.atan2(east, south) / _CONE_CONSTANT
    ) + _ORIGIN_LONGITUDE, F.degrees(latitude)


def reproject(
    x: ColumnOrName, y: ColumnOrName, epsg: ColumnOrName, to_epsg: int
) -> tuple[Column, Column]:
    """Reproject coordinates from each row's CRS, given by ``epsg``, to ``to_epsg``.

    Both outputs are null if either coordinate is null or the source CRS is neither Lambert-93 nor WGS84.
    """
    conversions = {LAMBERT_93: (WGS84, to_lambert93), WGS84: (LAMBERT_93, to_wgs84)}
    if to_epsg not in conversions:
        raise ValueError(
            f"cannot convert to EPSG {to_epsg}; choose one of {sorted(conversions)}"
        )
    from_epsg, convert = conversions[to_epsg]
    x, y = as_column(x), as_column(y)
    epsg = F.when(x.isNotNull() & y.isNotNull(), as_column(epsg))
    is_target_crs = epsg == to_epsg
    needs_conversion = epsg == from_epsg
    new_x, new_y = convert(x, y)
    return F.when(is_target_crs, x).when(needs_conversion, new_x), F.when(
        is_target_crs, y
    ).when(needs_conversion, new_y)


def point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a ``struct<x, y>`` point, the type used for polygon vertices."""
    return F.struct(as_column(x).alias("x"), as_column(y).alias("y"))


def reproject_polygons(
    polygons: ColumnOrName, epsg: ColumnOrName, to_epsg: int
) -> Column:
    """Reproject every vertex of a multipolygon, stored as nested arrays of polygons, rings and points."""

    def reproject_ring(ring: Column) -> Column:
        return F.transform(
            ring,
            lambda vertex: point(*reproject(vertex["x"], vertex["y"], epsg, to_epsg)),
        )

    reprojected = F.transform(
        polygons, lambda rings: F.transform(rings, reproject_ring)
    )
    return F.when(as_column(epsg) == to_epsg, as_column(polygons)).otherwise(
        reprojected
    )
