"""NULL-safe arithmetic, binning and great-circle distance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the mile-to-kilometre factor used for distances.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(fields: list[str | Column]) -> Column:
    """Row-wise sum with NULL counted as 0 (all NULL gives 0)."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    total = F.coalesce(_c(fields[0]), F.lit(0))
    for f in fields[1:]:
        total = total + F.coalesce(_c(f), F.lit(0))
    return total


def safe_subtract(fields: list[str | Column]) -> Column:
    """First field minus the others, NULL counted as 0."""
    if not fields:
        raise ValueError("safe_subtract needs at least one field")
    total = F.coalesce(_c(fields[0]), F.lit(0))
    for f in fields[1:]:
        total = total - F.coalesce(_c(f), F.lit(0))
    return total


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Ratio as double; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def width_bucket(value: str | Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bin 1..n with the lower edge inclusive; 0 below min, n + 1 from max up."""
    if num_buckets <= 0 or not max_value > min_value:
        raise ValueError("width_bucket needs num_buckets > 0 and max_value > min_value")
    return F.width_bucket(_c(value), F.lit(min_value), F.lit(max_value), F.lit(num_buckets)).cast("int")


def haversine_distance(
    lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column, unit: str = "mi"
) -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlmb = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles
