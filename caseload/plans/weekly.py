"""Weekly incidents per area: unusual weeks, and what to expect in the coming quarter.

Reports are counted once per number and week; all that follows works on the small table of
weekly counts. Weeks start on Monday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import event_timestamp
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports


def weekly_incidents(reports: DataFrame) -> DataFrame:
    """``area``, ``week`` (weeks since the Monday of 5 January 1970) and ``incidents``, its distinct report numbers."""
    day = F.unix_date(event_timestamp("date_occ", lenient=True).cast("date"))
    return (
        reports.select("dr_no", F.trim("area").alias("area"), F.floor((day - 4) / 7).cast("int").alias("week"))
        .filter("week is not null")
        .groupBy("area", "week")
        .agg(F.count_distinct("dr_no").alias("incidents"))
    )


def _monday(week) -> F.Column:
    return F.date_from_unix_date((week * 7 + 4).cast("int"))


def spikes(weekly: DataFrame, weeks: int = 52, z: float = 3.0) -> DataFrame:
    """Weeks whose incidents exceed the mean of the area's preceding ``weeks`` by ``z`` standard deviations.

    Weeks without incidents count as 0 in the mean though they have no row. The first ``weeks``
    weeks of the data are not judged.
    """
    weekly = weekly.checkpoint()
    first = weekly.agg(F.min("week")).first()[0]
    past = Window.partitionBy("area").orderBy("week").rangeBetween(-weeks, -1)
    total = F.coalesce(F.sum("incidents").over(past), F.lit(0))
    squares = F.coalesce(F.sum(F.col("incidents") * F.col("incidents")).over(past), F.lit(0))
    return (
        weekly.select(
            "*",
            (total / weeks).alias("baseline_mean"),
            F.sqrt((squares * weeks - total * total) / (weeks * (weeks - 1))).alias("baseline_stddev"),
        )
        .filter((F.col("week") >= F.lit(first) + weeks) & (F.col("incidents") > F.col("baseline_mean") + z * F.col("baseline_stddev")))
        .select("area", _monday(F.col("week")).alias("week_start"), "incidents", "baseline_mean", "baseline_stddev")
    )


def precinct_report_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which an area had far more incidents than in its preceding year."""
    return spikes(weekly_incidents(incident_reports(spark, tables_dir, columns=["dr_no", "area", "date_occ"])))


def forecast(weekly: DataFrame, horizon: int = 13, years: int = 3) -> DataFrame:
    """Expected incidents of each area in the ``horizon`` weeks after the last complete week.

    An area's level is its weekly mean over the last ``horizon`` weeks. The season comes from all
    areas together, as single areas are too noisy: the same weeks of up to ``years`` earlier years
    (with one week on either side), relative to the ``horizon`` weeks before them. ``low`` and
    ``high`` hold about 80 % of weeks, judged by the spread of the area's last year.

    The last week of the data is taken as incomplete.
    """
    weekly = weekly.checkpoint()
    last = (weekly.agg(F.max("week")).first()[0] or 0) - 1
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    ago = last - F.col("week")

    city = weekly.groupBy("week").agg(F.sum("incidents").alias("incidents"))
    back = F.explode(F.sequence(F.lit(1), F.lit(years))).alias("back")
    shifted = city.select("*", back).withColumn("from_end", F.col("week") - last + 52 * F.col("back"))
    base = shifted.filter(F.col("from_end").between(1 - horizon, 0)).groupBy("back").agg((F.sum("incidents") / horizon).alias("base"))
    season = (
        shifted.select("*", ahead)
        .filter(F.abs(F.col("from_end") - F.col("ahead")) <= 1)
        .groupBy("ahead", "back")
        .agg((F.sum("incidents") / 3).alias("then"))
        .join(base, "back")
        .groupBy("ahead")
        .agg((F.sum("then") / F.sum("base")).alias("season"))
    )
    recent, year = ago.between(0, horizon - 1), ago.between(0, 51)
    n = F.col("incidents")
    mean = F.coalesce(F.sum(F.when(year, n)), F.lit(0)) / 52
    areas = weekly.groupBy("area").agg(
        (F.coalesce(F.sum(F.when(recent, n)), F.lit(0)) / horizon).alias("level"),
        F.sqrt(F.greatest(F.lit(0.0), F.coalesce(F.sum(F.when(year, n * n)), F.lit(0)) / 52 - mean * mean)).alias("spread"),
    )
    expected = F.col("level") * F.coalesce("season", F.lit(1.0))
    return areas.select("*", ahead).join(season, "ahead", "left").select(
        "area",
        _monday(F.col("ahead") + last).alias("week_start"),
        expected.alias("expected_incidents"),
        F.greatest(F.lit(0.0), expected - 1.28 * F.col("spread")).alias("low"),
        (expected + 1.28 * F.col("spread")).alias("high"),
    )


def precinct_workload_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected weekly incidents per area for the coming quarter.

    Incidents dated after their own filing are mistyped and would move the quarter; they are left out.
    """
    reports = incident_reports(spark, tables_dir, columns=["dr_no", "area", "date_occ", "date_rptd"])
    occurred, filed = event_timestamp("date_occ", lenient=True), event_timestamp("date_rptd", lenient=True)
    return forecast(weekly_incidents(reports.filter(occurred <= filed)))


PRECINCT_REPORT_SPIKES_SQL = f"""
WITH weekly AS (SELECT trim(area) AS area, CAST(date_trunc('week', {R.either_ts('date_occ')}) AS DATE) AS week,
                       count(DISTINCT dr_no) AS incidents
                FROM {R.reports('dr_no, area, date_occ')} WHERE {R.either_ts('date_occ')} IS NOT NULL GROUP BY ALL),
     grid AS (SELECT area, CAST(week AS DATE) AS week, coalesce(incidents, 0) AS incidents FROM
              (SELECT DISTINCT area FROM weekly) CROSS JOIN
              (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM weekly)
              LEFT JOIN weekly USING (area, week)),
     judged AS (SELECT *, avg(incidents) OVER past AS baseline_mean, stddev_samp(incidents) OVER past AS baseline_stddev,
                       count(*) OVER past AS weeks FROM grid
                WINDOW past AS (PARTITION BY area ORDER BY week ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING))
SELECT area, week AS week_start, incidents, baseline_mean, baseline_stddev FROM judged
WHERE weeks = 52 AND incidents > baseline_mean + 3 * baseline_stddev
"""
