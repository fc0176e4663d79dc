"""Nearest-site assignment on latitude/longitude points.

Sites (police stations) are a small lookup, checked for size before use. Every point
takes the minimum of ``struct(distance, key)`` over all sites, so the nearest site and
the tie-break (smallest key) come from one comparison. Points are never shuffled or
paired into rows where the sites are few: each point produces exactly one row, in the task that
read it.

* Up to ``max_inline_sites`` sites (a few dozen stations) travel with the task as
  constants of an Arrow-batched pandas function that computes a points-by-sites
  distance matrix per batch with numpy and takes each row's minimum.
* Above that, sites are folded into one broadcast row and each point takes the
  ``array_min`` over the array, JVM-side (higher-order functions run interpreted, so
  this is the slower path, meant for lookups too large to ship as constants).
* Above ``max_array_sites`` sites the points search an index of nested cells (see
  :mod:`caseload.operators.site_index`): no site list is broadcast, and a point meets only the
  sites around it. The answer is the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from caseload.functions.geo import EARTH_RADIUS_KM, haversine_km
from caseload.operators.lookup import lookup_array
from caseload.operators.site_index import nearest_in_group

# Most sites shipped as constants of the vectorised nearest-site function; a batch then
# holds a 10,000-by-64 distance matrix (5 MB).
DEFAULT_MAX_INLINE_SITES = 64
# Most sites broadcast as one array, each of which every point is compared with.
DEFAULT_MAX_ARRAY_SITES = 1_000


def _located_sites(sites: DataFrame, lat: str, lon: str, key: str) -> DataFrame:
    return sites.select(
        F.col(lat).cast("double").alias("lat"),
        F.col(lon).cast("double").alias("lon"),
        F.col(key).alias("key"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))


def _best_in(array_col: str, lat: Column, lon: Column) -> Column:
    return F.array_min(
        F.transform(
            F.col(array_col),
            lambda s: F.struct(haversine_km(lat, lon, s["lat"], s["lon"]).alias("d"), s["key"].alias("k")),
        )
    )


def _nearest_of_few(site_rows) -> Callable[[Column, Column], Column]:
    """A vectorised ``(lat, lon) -> struct<k, d>`` over a few sites held in the closure.

    Whole-stage code generation of one distance expression per site grows past the size
    the JVM compiles once there are more than a handful of sites, and the higher-order
    array form runs interpreted; an Arrow-batched pandas function computes the same
    haversine formula as a points-by-sites matrix per batch instead. Sites are sorted by
    key and ``argmin`` returns the first minimum, so equal distances go to the smaller
    key. A point lacking a coordinate gets a null distance.
    """
    ordered = sorted(site_rows, key=lambda r: (r["key"] is None, r["key"]))
    keys = np.array([r["key"] for r in ordered], dtype=object)
    s_lat = np.radians(np.array([r["lat"] for r in ordered], dtype="float64"))
    s_lon = np.radians(np.array([r["lon"] for r in ordered], dtype="float64"))
    s_cos = np.cos(s_lat)

    @pandas_udf("struct<k: string, d: double>")
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        p_lat = np.radians(lat.to_numpy(dtype="float64", na_value=np.nan))[:, None]
        p_lon = np.radians(lon.to_numpy(dtype="float64", na_value=np.nan))[:, None]
        a = np.sin((s_lat - p_lat) / 2) ** 2 + np.cos(p_lat) * s_cos * np.sin((s_lon - p_lon) / 2) ** 2
        d = 2.0 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(a), 1.0))
        missing = np.isnan(p_lat[:, 0]) | np.isnan(p_lon[:, 0])
        best = np.argmin(np.where(np.isnan(d), np.inf, d), axis=1)
        dist = d[np.arange(len(best)), best]
        return pd.DataFrame(
            {
                "k": np.where(missing, None, keys[best]),
                "d": pd.Series(np.where(missing, np.nan, dist)).where(~missing, None),
            }
        )

    return nearest


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_lat: str,
    point_lon: str,
    site_lat: str,
    site_lon: str,
    site_key: str,
    key_name: str | None = None,
    distance_name: str = "distance_km",
    max_array_sites: int = DEFAULT_MAX_ARRAY_SITES,
    max_inline_sites: int = DEFAULT_MAX_INLINE_SITES,
) -> DataFrame:
    """Attach to each point its nearest site (haversine km) and the distance, with no radius limit.

    Points should have non-null coordinates (filter with ``is_located``); a point
    lacking one gets a null key and distance. Sites lacking a coordinate are ignored.
    Equal distances go to the smallest site key. With no usable site the result is
    empty. Coordinates are degrees.
    """
    key_name = key_name or site_key
    located = _located_sites(sites, site_lat, site_lon, site_key)
    lat, lon = F.col(point_lat), F.col(point_lon)
    # The vectorised path returns text keys; other key types take the array path.
    text_key = dict(located.dtypes)["key"] == "string"
    few = located.limit(max_inline_sites + 1).collect() if max_inline_sites > 0 and text_key else None
    if few is not None and 0 < len(few) <= max_inline_sites:
        # No filter on the result: a filter on the function's output would be pushed
        # below joins and filters on the points and evaluate the function on rows that
        # they drop.
        best = _nearest_of_few(few)(lat, lon)
        return points.withColumn("_best", best).select(
            *points.columns, F.col("_best.k").alias(key_name), F.col("_best.d").alias(distance_name)
        )
    n = len(few) if few is not None and len(few) == 0 else located.limit(max_array_sites + 1).count()
    if n == 0:
        return points.where(F.lit(False)).select(
            *points.columns, F.lit(None).cast(located.schema["key"].dataType).alias(key_name), F.lit(None).cast("double").alias(distance_name)
        )
    if n > max_array_sites:
        places = points.select(lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))
        nearest = nearest_in_group(places, located).withColumnsRenamed({"lat": "_lat", "lon": "_lon", "key": "_key", "distance_km": "_km"})
        found = points.join(nearest, (lat == F.col("_lat")) & (lon == F.col("_lon")), "left")
        return found.select(*[points[c] for c in points.columns], F.col("_key").alias(key_name), F.col("_km").alias(distance_name))
    out = points.crossJoin(F.broadcast(lookup_array(located, F.struct("lat", "lon", "key"), "_sites")))
    placed = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return out.withColumn("_best", F.when(placed, _best_in("_sites", lat, lon))).select(
        *points.columns, F.col("_best.k").alias(key_name), F.col("_best.d").alias(distance_name)
    )


def site_pairs(sites: DataFrame, site_lat: str, site_lon: str, site_key: str) -> DataFrame:
    """Distance between every ordered pair of located sites, a site with itself included.

    The output has n * n rows by definition, so this is for lookups such as a station list.
    """
    located = _located_sites(sites, site_lat, site_lon, site_key)
    start = located.select(F.col("key").alias("from_key"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    end = located.select(F.col("key").alias("to_key"), "lat", "lon")
    return start.crossJoin(end).select(
        "from_key", "to_key", haversine_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon")).alias("distance_km")
    )
