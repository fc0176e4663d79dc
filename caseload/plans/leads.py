"""Leads for open cases from cases that were solved: nearby, or worked in the same way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import is_closed, is_located, number
from caseload.operators import nearest_in_group
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports


def nearest_solved(reports: DataFrame) -> DataFrame:
    """``dr_no``, ``nearest_dr_no`` and ``distance_km`` of the nearest closed case of the same offence.

    A case is a report number; it is closed if any of its rows is. Its places are those of all its
    rows, and the least distance between places of one offence counts, however far. Open cases
    without a place, or with no closed case of their offence, are left out.
    """
    rows = reports.select(
        "dr_no", F.trim("crm_cd").alias("offence"), number("lat").alias("lat"), number("lon").alias("lon"), is_closed("status_desc").alias("closed")
    )
    solved = rows.groupBy("dr_no").agg(F.max("closed").alias("solved"))
    places = rows.filter(is_located("lat", "lon") & F.col("offence").isNotNull()).drop("closed").distinct()
    cases = places.join(solved, "dr_no").checkpoint()
    still_open, sites = cases.filter("not solved"), cases.filter("solved").withColumnRenamed("dr_no", "key")
    nearest = nearest_in_group(still_open, sites, ["offence"])
    best = F.min(F.struct("distance_km", "key")).alias("best")
    found = still_open.join(nearest, ["offence", "lat", "lon"]).groupBy("dr_no").agg(best)
    return found.select("dr_no", F.col("best.key").alias("nearest_dr_no"), "best.distance_km")


def nearest_solved_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every open case, the nearest closed case of the same offence."""
    return nearest_solved(incident_reports(spark, tables_dir, columns=["dr_no", "crm_cd", "lat", "lon", "status_desc"]))


NEAREST_SOLVED_CASE_SQL = f"""
WITH rows AS (SELECT dr_no, trim(crm_cd) AS offence, {R.number('lat')} AS lat, {R.number('lon')} AS lon, {R.closed('status_desc')} AS closed
              FROM {R.reports('dr_no, crm_cd, lat, lon, status_desc')}),
     places AS (SELECT DISTINCT dr_no, offence, radians(lat) AS lat, radians(lon) AS lon, solved
                FROM rows JOIN (SELECT dr_no, bool_or(closed) AS solved FROM rows GROUP BY dr_no) USING (dr_no)
                WHERE isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)),
     pairs AS (SELECT a.dr_no, b.dr_no AS other, 2 * 6371.0 * asin(least(1, sqrt(
                 sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
               FROM places a JOIN places b ON a.offence = b.offence AND NOT a.solved AND b.solved)
SELECT dr_no, min(other) FILTER (km = least_km) AS nearest_dr_no, min(km) AS distance_km
FROM (SELECT *, min(km) OVER (PARTITION BY dr_no) AS least_km FROM pairs) GROUP BY dr_no
"""
