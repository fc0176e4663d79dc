"""Trend and profile reports: monthly volumes, who each offence hits, where cases get
solved, and repeat locations.

Each is a single grouped aggregation over both period tables (map-side combined, so a
precinct, offence, premises or address holding a large share of the rows is no hot
task); the repeat-location ranking then runs on the per-(year, address) totals only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import age_group, event_timestamp, event_year, is_closed, normalize_blanks, percent, whole_number
from caseload.operators import flag_totals, merge_partials, top_k
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports


def monthly_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and closed reports per occurrence year, month and precinct.

    The month comes from the strict reading of ``date_occ``; rows that do not parse form
    the null year and month group. ``precinct`` is the trimmed ``area_name``.
    """
    reports = incident_reports(spark, tables_dir, columns=["date_occ", "area_name", "status_desc"])
    occurred = event_timestamp("date_occ")
    rows = reports.select(
        F.year(occurred).alias("year"),
        F.month(occurred).alias("month"),
        F.trim("area_name").alias("precinct"),
        is_closed("status_desc").alias("_closed"),
    )
    return rows.groupBy("year", "month", "precinct").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(F.col("_closed"), 1).otherwise(0)).cast("bigint").alias("closed_reports"),
    )


def victim_profile_by_offence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per offence code, age group (Unknown when missing) and sex.

    ``crm_cd`` and ``vict_sex`` are trimmed; a null or empty sex is ``(missing)``.
    """
    reports = incident_reports(spark, tables_dir, columns=["crm_cd", "vict_age", "vict_sex"])
    sex = F.trim("vict_sex")
    rows = reports.select(
        F.trim("crm_cd").alias("crm_cd"),
        age_group(whole_number("vict_age"), "Unknown").alias("age_group"),
        F.when(sex.isNull() | (sex == ""), F.lit("(missing)")).otherwise(sex).alias("vict_sex"),
    )
    return rows.groupBy("crm_cd", "age_group", "vict_sex").agg(F.count(F.lit(1)).alias("victims"))


def victim_descent_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victims per precinct and descent code; every row is one victim, and missing values are groups."""
    reports = incident_reports(spark, tables_dir, columns=["area_name", "vict_descent"])
    return reports.groupBy(F.trim("area_name").alias("precinct"), F.trim("vict_descent").alias("descent")).agg(
        F.count("*").alias("victim_count")
    )


def repeat_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k street addresses with the most reports in each occurrence year, ties kept.

    Addresses are compared upper-cased with outer blanks removed and inner runs of
    blanks made one space; empty and null addresses and rows without a strict year are
    left out. rank is 1 + the number of addresses of the year with more reports.
    """
    reports = incident_reports(spark, tables_dir, columns=["date_occ", "location"])
    rows = reports.select(
        F.year(event_timestamp("date_occ")).alias("year"),
        F.upper(normalize_blanks("location")).alias("location"),
    ).where(F.col("year").isNotNull() & F.col("location").isNotNull() & (F.col("location") != ""))
    counts = rows.groupBy("year", "location").agg(F.count(F.lit(1)).alias("reports"))
    ranked = top_k(counts, ["year"], [F.col("reports").desc()], k, ties=True)
    return ranked.select("year", "location", "reports", F.col("rank").cast("int"))


def premises_closure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, closed reports and closed-case rate per trimmed premises description (null a group)."""
    reports = incident_reports(spark, tables_dir, columns=["premis_desc", "status_desc"])
    rows = reports.select(F.trim("premis_desc").alias("premis_desc"), is_closed("status_desc").alias("_closed"))
    totals = flag_totals(rows, ["premis_desc"], F.col("_closed"), "reports", "closed_reports")
    return totals.withColumn("closed_case_rate", percent("closed_reports", "reports"))


# Report levels by the number that Spark gives each grouping set: a bit is set where a column is left out.
_LEVELS = ("year+precinct+offence", "year+precinct", "year+offence", "year", "precinct+offence", "precinct", "offence", "all")


def yearbook(reports: DataFrame) -> DataFrame:
    """``cases`` and ``closed_cases`` by year, precinct and offence, with subtotals of every combination.

    ``level`` names the columns that a row is about; the others are null. A missing year or
    precinct is a group of its own, told from a subtotal by ``level``. A case whose rows fall into
    several groups counts once in each. Nearly all cases fall into one and are summed before the
    subtotals are made; only the others are counted by their numbers.
    """
    keys = ["year", "precinct", "offence"]
    parts = (
        reports.select(
            "dr_no", event_year("date_occ").alias("year"), F.trim("area_name").alias("precinct"), F.trim("crm_cd").alias("offence"),
            is_closed("status_desc").alias("closed"),
        )
        .groupBy("dr_no", *keys)
        .agg(F.max("closed").alias("closed"))
        .withColumn("parts", F.count("*").over(Window.partitionBy("dr_no")))
    )
    plain = parts.filter("parts = 1").groupBy(*keys).agg(F.count("*").alias("n"), F.count_if("closed").alias("closed"))
    level = F.grouping_id().alias("level")
    subtotals = plain.cube(*keys).agg(level, F.sum("n").alias("cases"), F.sum("closed").alias("closed_cases"))
    number = F.col("dr_no")
    spread = parts.filter("parts > 1").cube(*keys).agg(
        level, F.count_distinct(number).alias("cases"), F.count_distinct(F.when(F.col("closed"), number)).alias("closed_cases")
    )
    totals = merge_partials([subtotals, spread], ["level", *keys], ["cases", "closed_cases"])
    names = F.array(*[F.lit(name) for name in _LEVELS])
    # Without any report, the level over all of them still has a row, but no case.
    return totals.filter("cases > 0").withColumn("level", F.get(names, F.col("level")))


def crime_yearbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cases by precinct and offence with subtotals at every level, for the annual report."""
    return yearbook(incident_reports(spark, tables_dir, columns=["dr_no", "date_occ", "area_name", "crm_cd", "status_desc"]))


CRIME_YEARBOOK_SQL = f"""
WITH rows AS (SELECT dr_no, {R.strict_year('date_occ')} AS year, trim(area_name) AS precinct, trim(crm_cd) AS offence,
              {R.closed('status_desc')} AS closed FROM {R.reports('dr_no, date_occ, area_name, crm_cd, status_desc')})
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(precinct) = 0 THEN 'precinct' END,
                                 CASE WHEN grouping(offence) = 0 THEN 'offence' END), ''), 'all') AS level,
       year, precinct, offence, count(DISTINCT dr_no) AS cases, count(DISTINCT dr_no) FILTER (closed) AS closed_cases
FROM rows GROUP BY CUBE (year, precinct, offence)
"""
_ROWS = R.reports("date_occ, area_name, status_desc, crm_cd, vict_age, vict_sex, location, premis_desc")
MONTHLY_REPORT_COUNTS_SQL = (
    "SELECT year, month, precinct, count(*) AS reports, CAST(sum(closed) AS BIGINT) AS closed_reports FROM "
    f"(SELECT CAST(year({R.strict_ts('date_occ')}) AS INTEGER) AS year, "
    f"CAST(month({R.strict_ts('date_occ')}) AS INTEGER) AS month, trim(area_name) AS precinct, "
    f"CASE WHEN {R.closed('status_desc')} THEN 1 ELSE 0 END AS closed FROM {_ROWS}) GROUP BY ALL"
)
VICTIM_PROFILE_BY_OFFENCE_SQL = (
    "SELECT crm_cd, age_group, vict_sex, count(*) AS victims FROM "
    f"(SELECT trim(crm_cd) AS crm_cd, {R.age_group('vict_age', 'Unknown')} AS age_group, "
    "CASE WHEN trim(vict_sex) IS NULL OR trim(vict_sex) = '' THEN '(missing)' ELSE trim(vict_sex) END AS vict_sex "
    f"FROM {_ROWS}) GROUP BY ALL"
)
VICTIM_DESCENT_BY_PRECINCT_SQL = (
    "SELECT trim(area_name) AS precinct, trim(vict_descent) AS descent, count(*) AS victim_count "
    f"FROM {R.reports('area_name, vict_descent')} GROUP BY ALL"
)
REPEAT_LOCATIONS_SQL = (
    "SELECT year, location, reports, rank FROM (SELECT year, location, reports, "
    "CAST(rank() OVER (PARTITION BY year ORDER BY reports DESC) AS INTEGER) AS rank FROM "
    "(SELECT year, location, count(*) AS reports FROM "
    f"(SELECT CAST(year({R.strict_ts('date_occ')}) AS INTEGER) AS year, "
    "upper(lower(trim(regexp_replace(location, ' +', ' ', 'g')))) AS location FROM "
    f"{_ROWS}) WHERE year IS NOT NULL AND location IS NOT NULL AND location <> '' GROUP BY ALL)) WHERE rank <= 10"
)
PREMISES_CLOSURE_RATES_SQL = (
    "SELECT premis_desc, count(*) AS reports, CAST(sum(closed) AS BIGINT) AS closed_reports, "
    "CAST(sum(closed) AS DOUBLE) * 100 / count(*) AS closed_case_rate FROM "
    f"(SELECT trim(premis_desc) AS premis_desc, CASE WHEN {R.closed('status_desc')} THEN 1 ELSE 0 END AS closed "
    f"FROM {_ROWS}) GROUP BY ALL"
)
