"""Great-circle distance and a spatial grid for expressing proximity searches as equi-joins."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371

# Pad each radius by this angle (about 6 m) so that floating-point error never excludes a cell.
_MARGIN_RADIANS = 1e-6


class Point(NamedTuple):
    """SQL expressions for a latitude and a longitude in degrees."""

    latitude: str
    longitude: str


def point_from_prefix(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    return Point(f"double({prefix}latitude)", f"double({prefix}longitude)")


def distance_sql(start: Point, end: Point) -> str:
    """Return SQL for the haversine distance in km, which is null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({end.latitude} - {start.latitude}) / 2), 2)"
        f" + cos(radians({start.latitude})) * cos(radians({end.latitude}))"
        f" * pow(sin(radians({end.longitude} - {start.longitude}) / 2), 2)"
    )
    all_not_null = " AND ".join(
        f"{coordinate} IS NOT NULL" for coordinate in (*start, *end)
    )
    return f"IF({all_not_null}, {2 * EARTH_RADIUS_KM} * asin(sqrt(least(abs({haversine}), 1))), NULL)"


def distance_km(start: Point, end: Point) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    return F.expr(distance_sql(start, end))


def _latitude_index_sql(latitude: str, n_bands: int) -> str:
    return f"floor(({latitude} + 90) * {n_bands} / 180)"


def _longitude_index_sql(longitude: str, n_bands: int) -> str:
    return f"floor(({longitude} + 180) * {n_bands} / 180)"


def grid_cell(point: Point, n_bands: int) -> Column:
    """Return a point's cell id on a grid of ``n_bands`` latitude bands and twice as many longitude sectors."""
    n_sectors = 2 * n_bands
    return F.expr(
        f"{_latitude_index_sql(point.latitude, n_bands)} * {n_sectors} + pmod({_longitude_index_sql(point.longitude, n_bands)}, {n_sectors})"
    )


def covering_cells(centre: Point, radius_km: str | float, n_bands: int) -> Column:
    """Return the distinct ids of the grid cells covering a circle, handling the antimeridian and the poles."""
    n_sectors = 2 * n_bands
    angle = f"(double({radius_km}) / {EARTH_RADIUS_KM} + {_MARGIN_RADIANS})"
    south = _latitude_index_sql(
        f"greatest({centre.latitude} - degrees({angle}), -90)", n_bands
    )
    north = _latitude_index_sql(
        f"least({centre.latitude} + degrees({angle}), 90)", n_bands
    )
    contains_pole = (
        f"abs({centre.latitude}) + degrees({angle} + {_MARGIN_RADIANS}) >= 90"
    )
    half_width = f"IF({contains_pole}, 180, degrees(asin(sin({angle}) / cos(radians({centre.latitude})))))"
    west = _longitude_index_sql(f"{centre.longitude} - {half_width}", n_bands)
    east = f"least({_longitude_index_sql(f'{centre.longitude} + {half_width}', n_bands)}, {west} + {n_sectors - 1})"
    band_cells = f"transform(sequence({west}, {east}), sector -> band * {n_sectors} + pmod(sector, {n_sectors}))"
    return F.expr(
        f"flatten(transform(sequence({south}, {north}), band -> {band_cells}))"
    )
