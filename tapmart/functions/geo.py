"""Great-circle distances between coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from tapmart.functions.expressions import ColumnOrName, as_column

# Two conventions for the Earth's radius; 3961 miles is 6374.6 km, so they are not interchangeable.
EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the unrounded great-circle distance in the unit of ``radius``, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_angle = _half_sine_squared(lat2 - lat1) + cos_lat_product * _half_sine_squared(
        lon2 - lon1
    )
    # For out-of-range latitudes the two terms can cancel to a slightly negative value, hence the abs.
    return asin(sqrt(F.abs(hav_angle))) * (2 * radius)


def _half_sine_squared(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the distance in miles (``mi``) or kilometres (``km``), using an Earth radius of 3961 miles."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}.")
    miles = haversine(lat1, lon1, lat2, lon2, EARTH_RADIUS_MILES)
    return miles if unit == "mi" else miles * KM_PER_MILE
