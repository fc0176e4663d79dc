"""Series of reports that may share an offender: the same offence, close in place and time.

Reports are never compared all with all. The globe and time are cut into blocks, and the reports
of an offence in one block are grouped together. Groups of different blocks are one series if they
share a report, as reports near an edge belong to the blocks on both sides.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import event_timestamp, is_closed, is_located, number
from caseload.functions.geo import EARTH_RADIUS_KM
from caseload.operators import connected_components, latest_before, next_in_group
from caseload.sources import incident_reports, read_table

_PORTION = 1_000_000  # pairs compared at once

# Executors may not have this package, so its functions travel with the tasks.
register_pickle_by_value(sys.modules[__name__])


def _with_blocks(places: DataFrame, reach: float, max_days: int) -> DataFrame:
    """Each place once for every ``block`` of the globe and of time that lies near it.

    Blocks are eight times as wide as the ``reach``, in degrees, and places go to all within half of
    it, so two close places meet in the block halfway between them. Bands of latitude are cut into
    columns, fewer towards the poles, where one column is left.
    """
    width, half = 8 * reach, 0.501 * reach  # a little more than half, for rounding
    band = F.explode(F.sequence(F.floor((F.col("lat") - half) / width), F.floor((F.col("lat") + half) / width)))
    edge = F.least(F.greatest(F.abs(F.col("band")), F.abs(F.col("band") + 1)) * width, F.lit(90.0))
    columns = F.greatest(F.floor(360 / width * F.cos(F.radians(edge))), F.lit(1))
    # How far the half reach goes in longitude; all the way round if it touches a pole.
    aside = F.when(F.abs("lat") + half < 90, F.degrees(F.asin(F.least(F.sin(F.radians(F.lit(half))) / F.cos(F.radians("lat")), F.lit(1.0))))).otherwise(180.0)
    west, east = (F.floor((F.col("lon") + side * F.col("aside")) / 360 * F.col("columns")) for side in (-1, 1))
    column = F.transform(F.sequence(west, F.least(east, west + F.col("columns") - 1)), lambda c: F.pmod(c, F.col("columns")))
    days = 32 * (max_days + 1)
    return (
        places.withColumn("band", band)
        .withColumns({"columns": columns, "aside": aside})
        .withColumn("column", F.explode(column))
        .withColumn("days", F.explode(F.sequence(F.floor(F.col("day") / days), F.floor((F.col("day") + max_days) / days))))
        .select(*places.columns, F.xxhash64("band", "column", "days").alias("block"))
    )


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of each pair of rows, in place; a group is named by its first row."""
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group[:] = group[group]


def _close_groups(lat: np.ndarray, lon: np.ndarray, day: np.ndarray, max_days: int, max_km: float) -> np.ndarray:
    """The group of each row, named by one of its rows: all that are close, directly or through others.

    Rows lie in cells as wide as the reach, so only neighbouring cells are compared. Each row is first
    compared with one row of each; once a whole cell is in the row's group, its other rows need no look.
    """
    lat, lon = np.radians(lat), np.radians(lon)
    reach = 2 * math.sin(max_km / (2 * EARTH_RADIUS_KM)) * 1.000001  # straight through a globe of radius 1
    at = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]) / reach
    axes = np.floor(np.vstack([at, day / (max_days + 1)])).astype(np.int64)
    axes -= axes.min(axis=1, keepdims=True)
    # One number for each cell, with room for a step beyond either end of an axis.
    steps = np.cumprod([1, *(axes.max(axis=1)[:-1] + 3)])
    numbers = steps @ axes
    order = np.argsort(numbers, kind="stable")
    lat, lon, day = lat[order], lon[order], day[order]
    cells, start, size = np.unique(numbers[order], return_index=True, return_counts=True)
    group = np.arange(len(day))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        soon = np.abs(day[a] - day[b]) <= max_days
        a, b = a[soon], b[soon]
        h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
        near = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(h), 1)) <= max_km
        _join_groups(group, a[near], b[near])

    def runs(first: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())

    # Each pair of cells once, and each cell with itself.
    near = np.array([steps @ step for step in itertools.product((-1, 0, 1), repeat=4)])
    beside = cells[:, None] + near[near >= 0]
    found = np.minimum(np.searchsorted(cells, beside), len(cells) - 1)
    cell, which = np.nonzero(cells[found] == beside)
    row, other = runs(start[cell], size[cell]), np.repeat(found[cell, which], size[cell])
    compare(row, start[other])
    while len(row):
        low, high = np.minimum.reduceat(group, start), np.maximum.reduceat(group, start)
        apart = (group[row] != low[other]) | (group[row] != high[other])
        row, other = row[apart], other[apart]
        now = np.searchsorted(np.cumsum(size[other]), _PORTION) + 1
        compare(np.repeat(row[:now], size[other[:now]]), runs(start[other[:now]], size[other[:now]]))
        row, other = row[now:], other[now:]
    named = np.empty_like(group)
    named[order] = group
    return named


def series_members(reports: DataFrame, max_days: int = 7, max_km: float = 0.5) -> DataFrame:
    """``dr_no`` and ``series_id`` of linked reports; see :func:`link_series`."""
    places = (
        reports.select(
            "dr_no",
            F.trim("crm_cd").alias("offence"),
            number("lat").alias("lat"),
            number("lon").alias("lon"),
            F.unix_date(event_timestamp("date_occ", lenient=True).cast("date")).alias("day"),
        )
        .filter(is_located("lat", "lon") & F.col("day").isNotNull() & F.col("offence").isNotNull() & F.col("dr_no").isNotNull())
    )

    def groups(block: pa.Table) -> pa.Table:
        number, lat, lon, day = (block[c].to_numpy() for c in ("dr_no", "lat", "lon", "day"))
        group = _close_groups(lat, lon, day, max_days, max_km)
        first, last = np.full(len(group), number.max()), np.full(len(group), number.min())
        np.minimum.at(first, group, number)
        np.maximum.at(last, group, number)
        linked = first[group] != last[group]
        return pa.table({"dr_no": number[linked], "part": first[group][linked]})

    blocks = _with_blocks(places, math.degrees(max_km / EARTH_RADIUS_KM), max_days)
    parts = blocks.groupBy("offence", "block").applyInArrow(groups, "dr_no long, part long")
    # A report in several groups makes them one series.
    parts = parts.withColumn("first", F.min("part").over(Window.partitionBy("dr_no"))).distinct().checkpoint()
    joined = connected_components(parts.filter("part != first").select("part", "first"))
    return (
        parts.filter("part = first")
        .join(joined, F.col("first") == F.col("node"), "left")
        .select("dr_no", F.coalesce("component", "first").alias("series_id"))
    )


def link_series(reports: DataFrame, max_days: int = 7, max_km: float = 0.5) -> DataFrame:
    """``dr_no``, ``series_id`` (the smallest number of its series) and ``series_size`` of linked reports.

    Two report numbers are linked if rows of theirs have one ``crm_cd``, at most ``max_days``
    between them and at most ``max_km``. Rows without a place, date or offence link to nothing.
    """
    series = series_members(reports, max_days, max_km)
    sizes = series.groupBy("series_id").agg(F.count("*").alias("series_size"))
    return series.join(sizes, "series_id").select("dr_no", "series_id", "series_size")


def linked_crime_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of one offence within 7 days and 500 metres of each other, directly or through others."""
    return link_series(incident_reports(spark, tables_dir, columns=["dr_no", "crm_cd", "date_occ", "lat", "lon"]))


def status_at_next_report(series: DataFrame, reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each case was closed when the next report of its series came in.

    ``series`` has ``dr_no`` and ``series_id``. Reports of a series follow each other by their
    earliest filing, then by number; those without a readable filing are left out. A case starts
    open and has the state of its latest change between its own filing and the next one, both
    included; closed wins among changes at one time.
    """
    filed = (
        reports.groupBy("dr_no").agg(F.min(event_timestamp("date_rptd", lenient=True)).alias("filed")).filter("filed is not null")
    )
    followed = next_in_group(series.select("dr_no", "series_id").join(filed, "dr_no"), "series_id", ["filed", "dr_no"]).filter("next is not null")
    asked = followed.select("dr_no", "series_id", "filed", F.col("next.dr_no").alias("next_dr_no"), F.col("next.filed").alias("next_filed"))
    states = changes.filter("status_desc is not null").select(
        "dr_no", event_timestamp("changed_on", lenient=True).alias("changed"), is_closed("status_desc").alias("closed")
    )
    known = latest_before(asked, states, ["dr_no"], "next_filed", "changed", F.col("closed"), "state")
    return known.select(
        "dr_no", "series_id", "next_dr_no",
        F.date_diff(F.col("next_filed").cast("date"), F.col("filed").cast("date")).alias("days_to_next"),
        F.coalesce((F.col("state.at") >= F.col("filed")) & F.col("state.value"), F.lit(False)).alias("closed"),
    )


def status_at_next_linked_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each case of a crime series was closed when the series' next report came in."""
    reports = incident_reports(spark, tables_dir, columns=["dr_no", "crm_cd", "date_occ", "date_rptd", "lat", "lon"])
    return status_at_next_report(series_members(reports), reports, read_table(spark, tables_dir, "case_status_changes"))
