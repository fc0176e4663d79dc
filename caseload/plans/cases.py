"""The life of a case: how long it takes to close, and how many cases are open.

A case is a report number. It opens when it is first reported and then follows the recorded
changes of its status. Repeated rows are merged by report number and time before anything is
counted, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import event_timestamp, event_year, is_closed
from caseload.operators import flatten_lists, sorted_lists
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports, read_table, work_path, write_table


def _time(name: str) -> Column:
    return event_timestamp(name, lenient=True)


def days_to_closure(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """``dr_no``, ``precincts`` (all that its rows name, null included) and ``days`` of each closed case.

    Days run from the first filing to the first closed status that is not before it; cases that
    were reopened later keep their first closing.
    """
    cases = reports.groupBy("dr_no").agg(
        F.min(_time("date_rptd").cast("date")).alias("filed"),
        F.collect_set(F.struct(F.trim("area_name").alias("precinct"))).alias("precincts"),
    )
    closings = (
        changes.filter(is_closed("status_desc"))
        .select("dr_no", _time("changed_on").cast("date").alias("closed"))
        .filter("closed is not null")
        .distinct()
    )
    return (
        closings.join(cases, "dr_no")
        .filter("closed >= filed")
        .groupBy("dr_no")
        .agg(F.any_value("precincts").alias("precincts"), F.min(F.date_diff("closed", "filed")).alias("days"))
    )


def time_to_closure_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed cases per precinct with the mean, median and largest number of days to closure."""
    reports = incident_reports(spark, tables_dir, columns=["dr_no", "date_rptd", "area_name"])
    cases = days_to_closure(reports, read_table(spark, tables_dir, "case_status_changes"))
    return cases.select("days", F.inline("precincts")).groupBy("precinct").agg(
        F.count("*").alias("closed_cases"),
        F.mean("days").alias("mean_days"),
        F.median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )


def open_cases(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """``area``, ``month``, ``opened_cases`` and ``open_cases`` at the end of each month.

    Every change of state becomes +1 or -1 in its month; a running sum over the few months of an
    area then gives the open cases. Closed wins over open at the same time.
    """
    cases = (
        reports.groupBy("dr_no")
        .agg(F.min(F.trim("area")).alias("area"), F.min(_time("date_rptd")).alias("opened"))
        .filter("opened is not null")
    )
    states = (
        changes.filter("status_desc is not null")
        .select("dr_no", _time("changed_on").alias("at"), is_closed("status_desc").cast("int").alias("closed"))
        .groupBy("dr_no", "at")
        .agg(F.max("closed").alias("closed"))
    )
    before = F.lag("closed", 1, 0).over(Window.partitionBy("dr_no").orderBy("at"))
    moves = (
        states.join(cases, "dr_no")
        .filter("at >= opened")
        .select("area", F.trunc("at", "month").alias("month"), F.lit(0).alias("opened"), (before - F.col("closed")).alias("move"))
    )
    openings = cases.select("area", F.trunc("opened", "month").alias("month"), F.lit(1).alias("opened"), F.lit(1).alias("move"))
    monthly = (
        openings.union(moves).groupBy("area", "month").agg(F.sum("opened").alias("opened_cases"), F.sum("move").alias("move"))
    ).checkpoint()
    span = monthly.filter("opened_cases > 0").agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"), F.expr("interval 1 month")))
    running = Window.partitionBy("area").orderBy("month")
    calendar = monthly.select("area").distinct().select(F.col("area").alias("_area"), months.alias("_month"))
    same = F.col("area").eqNullSafe(F.col("_area")) & (F.col("month") == F.col("_month"))  # a missing area is one too
    return (
        calendar.join(monthly, same, "left")
        .select(F.col("_area").alias("area"), F.col("_month").alias("month"), "opened_cases", "move")
        .fillna(0, ["opened_cases", "move"])
        .select("area", "month", "opened_cases", F.sum("move").over(running).alias("open_cases"))
    )


def open_cases_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases opened in each month and still open at its end, per area, months without cases included."""
    reports = incident_reports(spark, tables_dir, columns=["dr_no", "date_rptd", "area"])
    return open_cases(reports, read_table(spark, tables_dir, "case_status_changes"))


def report_backlog_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open reports per occurrence year and precinct, as shares of the precinct's and of the whole year's reports."""
    reports = incident_reports(spark, tables_dir, columns=["date_occ", "area_name", "status_desc"])
    totals = (
        reports.groupBy(event_year("date_occ").alias("year"), F.trim("area_name").alias("precinct"))
        .agg(F.count("*").alias("reports"), F.count_if(~is_closed("status_desc")).alias("open_cases"))
    )
    whole_year = F.sum("reports").over(Window.partitionBy("year"))
    return totals.select(
        "*",
        (F.col("open_cases") / F.col("reports")).alias("precinct_share"),
        (F.col("open_cases") / whole_year).alias("year_share"),
    )


def longest_open(reports: DataFrame, k: int = 10) -> DataFrame:
    """``area``, its ``open_cases`` and ``oldest``, the ``k`` of them filed first as one list.

    A case is open if none of its rows is closed. It was filed on its earliest readable day and
    belongs to its smallest area code; cases without such a day are left out. Equal days are
    ordered by report number.
    """
    cases = (
        reports.groupBy("dr_no")
        .agg(F.min(F.trim("area")).alias("area"), F.min(_time("date_rptd")).cast("date").alias("filed"), F.max(is_closed("status_desc")).alias("closed"))
        .filter("filed is not null and not closed")
    )
    lists = sorted_lists(cases, ["area"], [F.col("filed"), F.col("dr_no")], k, ["dr_no", "filed"], "oldest")
    counts = cases.groupBy(F.col("area").alias("_area")).agg(F.count("*").alias("open_cases"))
    return lists.join(counts, F.col("area").eqNullSafe(F.col("_area"))).select("area", "open_cases", "oldest")


def oldest_open_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each area's longest-open cases as one ordered list, for the weekly review.

    The same entries are stored one per row, numbered from 1 within their area, as the table
    ``oldest_open_cases`` in ``out_dir``.
    """
    reports = incident_reports(spark, tables_dir, columns=["dr_no", "date_rptd", "area", "status_desc"])
    lists = longest_open(reports).checkpoint()
    write_table(flatten_lists(lists, ["area"], "oldest"), out_dir or work_path(spark, "case-review"), "oldest_open_cases")
    return lists


_CLOSED = R.closed("status_desc")
OLDEST_OPEN_CASES_SQL = f"""
WITH cases AS (SELECT dr_no, min(trim(area)) AS area, CAST(min({R.either_ts('date_rptd')}) AS DATE) AS filed
               FROM {R.reports('dr_no, date_rptd, area, status_desc')}
               GROUP BY dr_no HAVING filed IS NOT NULL AND NOT bool_or({_CLOSED}))
SELECT area, count(*) AS open_cases, list({{'dr_no': dr_no, 'filed': filed}} ORDER BY filed, dr_no)[:10] AS oldest
FROM cases GROUP BY area
"""
TIME_TO_CLOSURE_BY_PRECINCT_SQL = f"""
WITH rows AS (SELECT dr_no, CAST({R.either_ts('date_rptd')} AS DATE) AS filed, trim(area_name) AS precinct
              FROM {R.reports('dr_no, date_rptd, area_name')}),
     filed AS (SELECT dr_no, min(filed) AS filed FROM rows GROUP BY dr_no),
     closed AS (SELECT dr_no, min(day - filed) AS days FROM filed JOIN
                (SELECT dr_no, CAST({R.either_ts('changed_on')} AS DATE) AS day FROM case_status_changes WHERE {_CLOSED})
                USING (dr_no) WHERE day >= filed GROUP BY dr_no)
SELECT precinct, count(*) AS closed_cases, avg(days) AS mean_days, median(days) AS median_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM closed JOIN (SELECT DISTINCT dr_no, precinct FROM rows) USING (dr_no) GROUP BY precinct
"""
# For each case and month, the last state reached before the month's end.
OPEN_CASES_BY_MONTH_SQL = f"""
WITH cases AS (SELECT dr_no, min(trim(area)) AS area, min({R.either_ts('date_rptd')}) AS opened
               FROM {R.reports('dr_no, date_rptd, area')} GROUP BY dr_no HAVING opened IS NOT NULL),
     months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(opened)), max(opened), INTERVAL 1 MONTH)) AS DATE)
                AS month FROM cases),
     changes AS (SELECT dr_no, changed, max({_CLOSED}) AS closed FROM
                 (SELECT *, {R.either_ts('changed_on')} AS changed FROM case_status_changes
                  WHERE status_desc IS NOT NULL) WHERE changed IS NOT NULL GROUP BY ALL),
     spans AS (SELECT dr_no, area, changed AS since, closed, lead(changed) OVER (PARTITION BY dr_no ORDER BY changed) AS until
               FROM changes JOIN cases USING (dr_no) WHERE changed >= opened),
     open_spans AS (SELECT area, since, until FROM spans WHERE NOT closed UNION ALL
                    SELECT area, opened, first FROM cases LEFT JOIN
                    (SELECT dr_no, min(since) AS first FROM spans GROUP BY dr_no) USING (dr_no))
SELECT area, month,
       (SELECT count(*) FROM cases c WHERE c.area IS NOT DISTINCT FROM a.area AND date_trunc('month', opened) = month) AS opened_cases,
       (SELECT count(*) FROM open_spans s WHERE s.area IS NOT DISTINCT FROM a.area AND since < month + INTERVAL 1 MONTH
        AND (until IS NULL OR until >= month + INTERVAL 1 MONTH)) AS open_cases
FROM (SELECT DISTINCT area FROM cases) a CROSS JOIN months
"""
REPORT_BACKLOG_BY_YEAR_SQL = f"""
SELECT year, precinct, count(*) AS reports, count(*) FILTER (open) AS open_cases,
       count(*) FILTER (open) / count(*) AS precinct_share,
       count(*) FILTER (open) / sum(count(*)) OVER (PARTITION BY year) AS year_share
FROM (SELECT {R.strict_year('date_occ')} AS year, trim(area_name) AS precinct, NOT {_CLOSED} AS open
      FROM {R.reports('date_occ, area_name, status_desc')}) GROUP BY year, precinct
"""
