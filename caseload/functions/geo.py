"""Great-circle geometry on latitude/longitude columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions._util import as_col

# Mean Earth radius in kilometres used by the haversine distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance ``2R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))``.

    Any null input gives null. The square root is clamped at 1 so rounding error near
    antipodal points cannot turn ``asin`` into NaN.
    """
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    s1 = F.sin(dphi / 2)
    s2 = F.sin(dlam / 2)
    a = s1 * s1 + F.cos(p1) * F.cos(p2) * s2 * s2
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(root)


def is_located(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present and not both zero; a single zero is kept."""
    la, lo = as_col(lat), as_col(lon)
    return la.isNotNull() & lo.isNotNull() & ~((la == 0.0) & (lo == 0.0))
