"""The nearest of any number of sites, by an index of nested cells.

Places are points on a globe of radius 1, and space is cut into cubes whose sides shrink fourfold
from level to level. Most places find their site close by: each first looks at the sites of its own
cell, and then only into those cells around it that are nearer than the best of these.

Places without a site in their cell, or with a crowded cell in reach, search from the top. They
start with the few cells that hold all sites of a group. In each step a place looks into the cells
it still has and keeps those that can hold a site as near as the nearest one met so far, until so
few sites share a cell that they can be compared one by one.
Straight distances through the globe keep their order at the poles and the date line.

Neither the sites nor the index are broadcast or collected, and equal places are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.geo import EARTH_RADIUS_KM, haversine_km
from caseload.sources.workspace import work_path

# A cell with at most this many sites is searched one by one.
CELL_SITES = 64
# The search starts at the deepest level where a group has about this many cells at most.
_FIRST_CELLS = 64
# A cell with this many times more sites than usual is crowded.
_CROWDED = 32
_DEEPEST = 24  # cells of less than a thousandth of a millimetre
_AXES = ("x", "y", "z")


def _on_globe(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(axis: str, level: float) -> Column:
    """Number of the cell along one axis; a quarter of it, rounded down, is the cell one level up."""
    return F.floor((F.col(axis) + 1) * (4.0**level / 2))


def _squared(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [p * p for p in parts])


def _cells(sites: DataFrame, group: Sequence[str], level: int) -> DataFrame:
    """Cells of a level that hold sites: their number, one of them, and the cell one level up."""
    at = [_cell(a, level).alias(f"c{a}") for a in _AXES]
    cells = sites.groupBy(*[F.col(g).alias(f"_{g}") for g in group], *at).agg(F.count("*").alias("sites"), F.min(F.struct(*_AXES)).alias("one"))
    return cells.withColumns({f"up_{a}": F.shiftright(f"c{a}", 2) for a in _AXES})


def _looked_into(met: DataFrame, group: Sequence[str], level: int) -> DataFrame:
    """Keep the cells of each place that can hold its nearest site."""
    side = 2 / 4.0**level
    gaps = [F.greatest(F.lit(0.0), F.col(f"c{a}") * side - 1 - F.col(a), F.col(a) + 1 - (F.col(f"c{a}") + 1) * side) for a in _AXES]
    place = [*group, "lat", "lon", *_AXES]
    cell = F.struct(*[f"c{a}" for a in _AXES], "sites", _squared(gaps).alias("gap"))
    reach = "reach * 1.000001 + 1e-18"  # room for rounding
    return (
        met.withColumn("reach", F.least("reach", _squared([F.col(a) - F.col(f"one.{a}") for a in _AXES])))
        .withColumn("cell", cell)
        .filter(f"cell.gap <= {reach}")
        .groupBy(*place)
        .agg(F.min("reach").alias("reach"), F.collect_list("cell").alias("cells"))
        .select(*place, "reach", F.explode("cells").alias("cell"))
        .filter(f"cell.gap <= {reach}")
        .select(*place, "reach", "cell.*")
        .drop("gap")
    )


def _same(group: Sequence[str]) -> list[Column]:
    return [F.col(g) == F.col(f"_{g}") for g in group]


def _close_by(places: DataFrame, sites: DataFrame, group: Sequence[str], level: float, cell_sites: int) -> tuple[DataFrame, DataFrame]:
    """Places with their ``best`` site, found in their own cell and those around it, and the places left over."""
    spark = places.sparkSession
    cell, place = [f"c{a}" for a in _AXES], [*group, "lat", "lon"]
    at = {f"c{a}": _cell(a, level) for a in _AXES}
    own = Window.partitionBy(*group, *cell)
    # One row per cell, with its sites; one site stands for all of a crowded cell.
    held = (
        sites.withColumns(at)
        .withColumns({"crowded": F.count("*").over(own) > _CROWDED * cell_sites, "one": F.min(F.struct("lat", "lon")).over(own)})
        .filter(~F.col("crowded") | (F.struct("lat", "lon") == F.col("one")))
        .groupBy(*[F.col(c).alias(f"_{c}") for c in (*group, *cell)])
        .agg(F.collect_list(F.struct("lat", "lon", "key")).alias("held"), F.max("crowded").alias("crowded"))
    )
    same = [F.col(c) == F.col(f"_{c}") for c in (*group, *cell)]
    best = F.array_min(F.transform("held", lambda s: F.struct(haversine_km("lat", "lon", s["lat"], s["lon"]).alias("distance_km"), s["key"].alias("key")))).alias("best")
    crowded = F.coalesce("crowded", F.lit(False)).alias("crowded")

    path = work_path(spark, "nearest")
    places.withColumns(at).join(held, same, "left").select(*place, best, crowded).write.option("compression", "zstd").parquet(path)
    first = _on_globe(spark.read.parquet(path)).withColumns(at)
    # Straight through the globe, with room for rounding.
    first = first.withColumn("reach", F.sin(F.col("best.distance_km") / (2 * EARTH_RADIUS_KM)) * 2.000002 + 1e-9)
    ends = {a: [F.floor((F.col(a) + side * F.col("reach") + 1) * (4.0**level / 2)) for side in (-1, 1)] for a in _AXES}
    inside = reduce(lambda a, b: a & b, [ends[a][0] == ends[a][1] for a in _AXES])
    found = first.filter("best is not null and not crowded")

    around = found.filter(~inside).select(*place, *_AXES, "reach", F.col("best").alias("own"), F.struct(*cell).alias("home"), *[F.struct(*ends[a]).alias(f"to_{a}") for a in _AXES])
    for a in _AXES:
        around = around.withColumn(f"c{a}", F.explode(F.sequence(f"to_{a}.col1", f"to_{a}.col2")))
    side = 2 / 4.0**level
    gaps = [F.greatest(F.lit(0.0), F.col(f"c{a}") * side - 1 - F.col(a), F.col(a) + 1 - (F.col(f"c{a}") + 1) * side) for a in _AXES]
    around = around.filter((F.struct(*cell) == F.col("home")) | (_squared(gaps) <= F.col("reach") * F.col("reach")))
    # The own cell stays in the list, without its sites, so that no place is lost.
    looked = around.withColumn("cx", F.when(F.struct(*cell) != F.col("home"), F.col("cx"))).select(*place, *cell, "own").join(held, same, "left")
    looked = looked.select(*place, "own", best, crowded).groupBy(*place).agg(*[f(c).alias(c) for f, c in ((F.min, "own"), (F.min, "best"), (F.max, "crowded"))]).checkpoint()

    done = found.filter(inside).select(*place, "best").union(looked.filter("not crowded").select(*place, F.least("own", "best")))
    left = first.filter("best is null or crowded").select(*place).union(looked.filter("crowded").select(*place))
    return done.select(*place, "best.key", "best.distance_km"), left


def nearest_in_group(places: DataFrame, sites: DataFrame, group: Sequence[str] = (), cell_sites: int = CELL_SITES) -> DataFrame:
    """Each different place with the ``key`` of its nearest site and ``distance_km`` to it.

    ``places`` has ``lat`` and ``lon`` in degrees and the columns of ``group``; ``sites`` also has
    ``key``. Only sites with the same values in ``group`` are looked at, at any distance. Of equally
    near sites the one with the smallest key counts. Places and sites that lack a coordinate or a
    group value are left out, and so are places whose group has no site. Distances are great-circle
    distances in kilometres.
    """
    group = list(group)
    whole = " and ".join(f"{c} is not null" for c in ("lat", "lon", *group)) + " and not isnan(lat) and not isnan(lon)"
    sites = sites.filter(whole).groupBy(*group, "lat", "lon").agg(F.min("key").alias("key"))
    sites = _on_globe(sites).checkpoint()
    places = _on_globe(places.filter(whole).select(*group, "lat", "lon").distinct())

    # Estimates only choose where the searches start; any level gives the same answer.
    levels = range(1, _DEEPEST)
    counted = [F.approx_count_distinct(F.struct(*[_cell(a, level) for a in _AXES])).alias(f"n{level}") for level in levels]
    counts = sites.groupBy(*group).agg(F.count("*").alias("n0"), *counted)
    total, *cells = counts.agg(F.sum("n0"), *[F.sum(f"n{level}") for level in levels], *[F.max(f"n{level}") for level in levels]).first()
    cells, widest = cells[: len(levels)], cells[len(levels) :]
    level = sum(1 for n in widest if n is not None and n <= _FIRST_CELLS)
    # Where cells hold an eighth of ``cell_sites`` on average, as most places lie in fuller ones; a level deeper, they hold about a sixteenth.
    few = max(1, cell_sites // 8)
    usual = max([deep + math.log(total / n / few, 16) for deep, n in zip(levels, cells) if n and total / n >= few], default=0)
    close, places = _close_by(places, sites, group, usual, few)
    places = _on_globe(places)
    # With the globe as one cell, every cell of the first level is met.
    cells = _cells(sites, group, level).drop(*[f"up_{a}" for a in _AXES])
    met = places.withColumn("reach", F.lit(float("inf"))).join(cells, _same(group) or F.lit(True))
    found = _looked_into(met, group, level).checkpoint()
    while level < _DEEPEST and (found.agg(F.max("sites")).first()[0] or 0) > cell_sites:
        level += 1
        into = [F.col(f"f.c{a}") == F.col(f"up_{a}") for a in _AXES]
        met = found.drop("sites").alias("f").join(_cells(sites, group, level), [*_same(group), *into]).drop(*[F.col(f"f.c{a}") for a in _AXES])
        found = _looked_into(met, group, level).checkpoint()

    last = sites.select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "key", *[_cell(a, level).alias(f"s{a}") for a in _AXES]
    )
    near = found.join(last, [*_same(group), *[F.col(f"c{a}") == F.col(f"s{a}") for a in _AXES]])
    best = F.min(F.struct(haversine_km("lat", "lon", "s_lat", "s_lon").alias("distance_km"), "key")).alias("best")
    return close.union(near.groupBy(*group, "lat", "lon").agg(best).select(*group, "lat", "lon", "best.key", "best.distance_km"))
