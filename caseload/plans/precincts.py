"""Case-closure reports per precinct and year.

Rows of both period tables get a calendar year (strict or lenient reading of the
occurrence timestamp), a trimmed precinct name and a closed flag. Totals per
(year, precinct) come from one map-side-combined aggregation over both periods, so
groups that span the two files merge without a join. Ranking then runs on the small
per-group table, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import event_timestamp, event_year, has_phrase, is_closed, percent, tokens
from caseload.operators import flag_tokens, flag_totals, top_k
from caseload.plans import reference_sql as R
from caseload.plans.victims import AGGRAVATED_ASSAULT
from caseload.sources import incident_reports, read_table

_READ = ["dr_no", "date_occ", "date_rptd", "area_name", "status_desc", "crm_cd", "weapon_desc"]


def closure_totals(
    reports: DataFrame,
    lenient: bool = False,
    drop_null_keys: bool = False,
    empty_is_open: bool = False,
) -> DataFrame:
    """Total and closed cases per (year, precinct); null year and null precinct are groups.

    ``lenient`` also reads a bare leading date; ``drop_null_keys`` drops rows lacking
    either key; ``empty_is_open`` treats an empty status as open.
    """
    rows = reports.select(
        event_year("date_occ", lenient=lenient).alias("year"),
        F.trim("area_name").alias("precinct"),
        is_closed("status_desc", empty_is_open=empty_is_open).alias("_closed"),
    )
    if drop_null_keys:
        rows = rows.where(F.col("year").isNotNull() & F.col("precinct").isNotNull())
    return flag_totals(rows, ["year", "precinct"], F.col("_closed"), "total_cases", "closed_cases")


def with_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("closed_case_rate", percent("closed_cases", "total_cases"))


def ranked_precincts(totals: DataFrame, k: int | None = None, ties: bool = True) -> DataFrame:
    """Rank precincts within each year by closed-case rate (highest first).

    With ``ties`` equal rates share a rank and leave a gap; otherwise ties are cut by
    precinct name. ``k`` keeps ranks up to k; ``None`` keeps all.
    """
    rated = with_rate(totals)
    order = [F.col("closed_case_rate").desc()] + ([] if ties else [F.col("precinct").asc()])
    if k is None:
        fn = F.rank() if ties else F.row_number()
        ranked = rated.withColumn("rank", fn.over(Window.partitionBy("year").orderBy(*order)))
    else:
        ranked = top_k(rated, ["year"], order, k, ties=ties)
    return ranked.select("year", "precinct", "closed_case_rate", F.col("rank").cast("int"))


def top_precincts_of(reports: DataFrame, k: int = 3) -> DataFrame:
    """Per year, precincts with the k highest closed-case rates, ties and null groups kept."""
    return ranked_precincts(closure_totals(reports), k=k, ties=True).orderBy(
        F.col("year").asc_nulls_first(), "rank", F.col("precinct").asc_nulls_first()
    )


def top_precincts(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each year, the precincts with the three highest closed-case rates, keeping ties."""
    return top_precincts_of(incident_reports(spark, tables_dir, columns=_READ), k)


# One statement answering top_precincts over the two period tables registered as views.
TOP_PRECINCTS_SPARK_SQL = """
WITH reports AS (
  SELECT date_occ, area_name, status_desc FROM {early}
  UNION ALL
  SELECT date_occ, area_name, status_desc FROM {late}
),
typed AS (
  SELECT
    year(CAST(try_to_timestamp(trim(date_occ), 'MM/dd/yyyy hh:mm:ss a') AS TIMESTAMP_NTZ)) AS year,
    trim(area_name) AS precinct,
    CASE WHEN trim(status_desc) IS NOT NULL AND trim(status_desc) NOT IN ('UNK', 'Invest Cont')
         THEN 1 ELSE 0 END AS closed
  FROM reports
),
totals AS (
  SELECT year, precinct, count(*) AS total_cases, sum(closed) AS closed_cases
  FROM typed GROUP BY year, precinct
),
rated AS (
  SELECT year, precinct, CAST(closed_cases AS DOUBLE) * 100 / total_cases AS closed_case_rate
  FROM totals
),
ranked AS (
  SELECT year, precinct, closed_case_rate,
         rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC) AS rank
  FROM rated
)
SELECT year, precinct, closed_case_rate, CAST(rank AS INT) AS rank
FROM ranked WHERE rank <= {k}
ORDER BY year NULLS FIRST, rank, precinct NULLS FIRST
"""


def top_precincts_sql(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """top_precincts posed as one SQL statement over the period tables registered as views."""
    early, late = "incidents_2010s", "incidents_2020s"
    read_table(spark, tables_dir, early).createOrReplaceTempView(early)
    read_table(spark, tables_dir, late).createOrReplaceTempView(late)
    return spark.sql(TOP_PRECINCTS_SPARK_SQL.format(early=early, late=late, k=int(k)))


def top_precincts_exact(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """At most k precincts a year: lenient dates, rows lacking year or precinct dropped,
    empty status open, ties cut by precinct name."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    totals = closure_totals(reports, lenient=True, drop_null_keys=True, empty_is_open=True)
    return ranked_precincts(totals, k=k, ties=False).orderBy("year", "rank")


def precinct_year_closure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and closed report counts per (year, precinct), merged over both periods."""
    return closure_totals(incident_reports(spark, tables_dir, columns=_READ))


def precinct_closure_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every precinct ranked within each year by closed-case rate, ties sharing a rank."""
    return ranked_precincts(closure_totals(incident_reports(spark, tables_dir, columns=_READ)))


def precinct_rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each precinct's closed-case rank per year next to its rank in the year before."""
    totals = closure_totals(incident_reports(spark, tables_dir, columns=_READ), drop_null_keys=True)
    ranks = ranked_precincts(totals).select("year", "precinct", "rank")
    before = ranks.select(
        (F.col("year") + 1).alias("year"), "precinct", F.col("rank").alias("previous_rank")
    )
    joined = ranks.join(before, on=["year", "precinct"], how="left")
    return joined.select(
        "year",
        "precinct",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def closure_rate_by_crime_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-case rate per trimmed offence code across both periods."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    rows = reports.select(F.trim("crm_cd").alias("crm_cd"), is_closed("status_desc").alias("_closed"))
    totals = flag_totals(rows, ["crm_cd"], F.col("_closed"), "total_cases", "closed_cases")
    return totals.withColumn("closed_case_rate", percent("closed_cases", "total_cases")).orderBy(
        F.col("closed_case_rate").desc(), F.col("crm_cd").asc_nulls_first()
    )


def weapon_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and closed-case rate per period and trimmed weapon description (null: none recorded)."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    rows = reports.select("source", F.trim("weapon_desc").alias("weapon_desc"), is_closed("status_desc").alias("_c"))
    totals = flag_totals(rows, ["source", "weapon_desc"], F.col("_c"), "reports", "_closed")
    return totals.select(
        "source", "weapon_desc", "reports", percent("_closed", "reports").alias("closed_case_rate")
    )


def report_delay_by_precinct(spark: SparkSession, tables_dir: str, late_after_days: int = 30) -> DataFrame:
    """Days from occurrence to filing per precinct: reports, mean, max and late reports."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    occurred = event_timestamp("date_occ", lenient=True)
    reported = event_timestamp("date_rptd", lenient=True)
    rows = reports.select(
        F.trim("area_name").alias("precinct"),
        F.datediff(F.to_date(reported), F.to_date(occurred)).alias("delay"),
    ).where(F.col("delay").isNotNull())
    return rows.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.sum(F.when(F.col("delay") > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_reports"),
    )


def report_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's strict occurrence year and its lenient year (bare leading date accepted)."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    return reports.select(
        "dr_no",
        event_year("date_occ").alias("strict_year"),
        event_year("date_occ", lenient=True).alias("lenient_year"),
    )


def late_filings_by_year(spark: SparkSession, tables_dir: str, period_start_year: int = 2020) -> DataFrame:
    """Reports in the later period file whose incident occurred before that period, per year."""
    late = read_table(spark, tables_dir, "incidents_2020s")
    year = F.year(event_timestamp("date_occ", lenient=True))
    rows = late.select(year.alias("year"), "dr_no").where(F.col("year") < period_start_year)
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("dr_no").alias("distinct_reports")
    )


def precinct_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, closed reports, aggravated assaults and weapon-coded reports per (year, precinct).

    The weapon flag tests each row's code tokens against the size-checked, broadcast set
    of weapon codes; the four counts then come from one map-side-combined aggregation.
    """
    from caseload.plans.stations import weapon_codes

    reports = incident_reports(spark, tables_dir, columns=["date_occ", "area_name", "status_desc", "crm_cd_desc", "mocodes"])
    codes = weapon_codes(read_table(spark, tables_dir, "mo_code_lines"))
    flagged = flag_tokens(reports, tokens("mocodes"), codes, "mo_code", "_weapon")
    rows = flagged.select(
        event_year("date_occ").alias("year"),
        F.trim("area_name").alias("precinct"),
        is_closed("status_desc").alias("_closed"),
        F.coalesce(has_phrase("crm_cd_desc", AGGRAVATED_ASSAULT), F.lit(False)).alias("_assault"),
        "_weapon",
    )

    def count_if(c: str):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    return rows.groupBy("year", "precinct").agg(
        F.count(F.lit(1)).alias("reports"),
        count_if("_closed").alias("closed_reports"),
        count_if("_assault").alias("assault_reports"),
        count_if("_weapon").alias("weapon_reports"),
    )


_ROWS = R.reports("dr_no, date_occ, date_rptd, area_name, status_desc, crm_cd, weapon_desc")
_TOTALS = (
    f"SELECT {R.strict_year('date_occ')} AS year, trim(area_name) AS precinct, count(*) AS total_cases, "
    f"CAST(sum(CASE WHEN {R.closed('status_desc')} THEN 1 ELSE 0 END) AS BIGINT) AS closed_cases "
    f"FROM {_ROWS} GROUP BY ALL"
)
_RANKED = (
    "SELECT year, precinct, CAST(closed_cases AS DOUBLE) * 100 / total_cases AS closed_case_rate, "
    "CAST(rank() OVER (PARTITION BY year ORDER BY CAST(closed_cases AS DOUBLE) * 100 / total_cases DESC) AS INTEGER) AS rank "
    f"FROM ({_TOTALS})"
)

PRECINCT_YEAR_CLOSURE_TOTALS_SQL = _TOTALS
PRECINCT_CLOSURE_RANKING_SQL = _RANKED
TOP_PRECINCTS_SQL = (
    f"SELECT * FROM ({_RANKED}) WHERE rank <= 3 ORDER BY year NULLS FIRST, rank, precinct NULLS FIRST"
)
_EXACT_TOTALS = (
    f"SELECT year, precinct, count(*) AS total_cases, "
    f"sum(CASE WHEN {R.closed('status_desc', empty_is_open=True)} THEN 1 ELSE 0 END) AS closed_cases "
    f"FROM (SELECT {R.lenient_year('date_occ')} AS year, trim(area_name) AS precinct, status_desc FROM {_ROWS}) "
    "WHERE year IS NOT NULL AND precinct IS NOT NULL GROUP BY ALL"
)
TOP_PRECINCTS_EXACT_SQL = (
    "SELECT year, precinct, closed_case_rate, rank FROM (SELECT year, precinct, "
    "CAST(closed_cases AS DOUBLE) * 100 / total_cases AS closed_case_rate, CAST(row_number() OVER (PARTITION BY year "
    "ORDER BY CAST(closed_cases AS DOUBLE) * 100 / total_cases DESC, precinct) AS INTEGER) AS rank "
    f"FROM ({_EXACT_TOTALS})) WHERE rank <= 3 ORDER BY year, rank"
)
_TREND_RANKS = (
    "SELECT year, precinct, CAST(rank() OVER (PARTITION BY year ORDER BY CAST(closed_cases AS DOUBLE) * 100 / total_cases DESC) "
    f"AS INTEGER) AS rank FROM ({_TOTALS}) WHERE year IS NOT NULL AND precinct IS NOT NULL"
)
PRECINCT_RANK_TREND_SQL = (
    f"SELECT a.year, a.precinct, a.rank, b.rank AS previous_rank, CAST(b.rank - a.rank AS INTEGER) AS rank_change "
    f"FROM ({_TREND_RANKS}) a LEFT JOIN ({_TREND_RANKS}) b ON b.year = a.year - 1 AND b.precinct = a.precinct"
)
CLOSURE_RATE_BY_CRIME_TYPE_SQL = (
    "SELECT crm_cd, total_cases, closed_cases, CAST(closed_cases AS DOUBLE) * 100 / total_cases AS closed_case_rate FROM "
    f"(SELECT trim(crm_cd) AS crm_cd, count(*) AS total_cases, "
    f"CAST(sum(CASE WHEN {R.closed('status_desc')} THEN 1 ELSE 0 END) AS BIGINT) AS closed_cases "
    f"FROM {_ROWS} GROUP BY ALL) ORDER BY closed_case_rate DESC, crm_cd NULLS FIRST"
)
WEAPON_TYPE_COUNTS_SQL = (
    "SELECT source, weapon_desc, reports, CAST(closed AS DOUBLE) * 100 / reports AS closed_case_rate FROM "
    f"(SELECT source, trim(weapon_desc) AS weapon_desc, count(*) AS reports, "
    f"sum(CASE WHEN {R.closed('status_desc')} THEN 1 ELSE 0 END) AS closed FROM {_ROWS} GROUP BY ALL)"
)
REPORT_DELAY_BY_PRECINCT_SQL = (
    "SELECT precinct, count(*) AS reports, avg(delay) AS mean_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days, "
    "CAST(sum(CASE WHEN delay > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_reports FROM "
    f"(SELECT trim(area_name) AS precinct, date_diff('day', CAST({R.either_ts('date_occ')} AS DATE), "
    f"CAST({R.either_ts('date_rptd')} AS DATE)) AS delay FROM {_ROWS}) WHERE delay IS NOT NULL GROUP BY ALL"
)
REPORT_YEAR_SQL = (
    f"SELECT dr_no, {R.strict_year('date_occ')} AS strict_year, {R.lenient_year('date_occ')} AS lenient_year FROM {_ROWS}"
)
LATE_FILINGS_BY_YEAR_SQL = (
    "SELECT year, count(*) AS reports, count(DISTINCT dr_no) AS distinct_reports FROM "
    f"(SELECT CAST(year({R.either_ts('date_occ')}) AS INTEGER) AS year, dr_no FROM incidents_2020s) "
    "WHERE year < 2020 GROUP BY ALL"
)
_SUMMARY_ROWS = R.reports("date_occ, area_name, status_desc, crm_cd_desc, mocodes")
PRECINCT_YEAR_SUMMARY_SQL = (
    "SELECT year, precinct, count(*) AS reports, CAST(sum(closed) AS BIGINT) AS closed_reports, "
    "CAST(sum(assault) AS BIGINT) AS assault_reports, CAST(sum(weapon) AS BIGINT) AS weapon_reports FROM "
    f"(SELECT {R.strict_year('date_occ')} AS year, trim(area_name) AS precinct, "
    f"CASE WHEN {R.closed('status_desc')} THEN 1 ELSE 0 END AS closed, "
    "CASE WHEN coalesce(lower(crm_cd_desc) LIKE '%aggravated assault%', false) THEN 1 ELSE 0 END AS assault, "
    f"CASE WHEN EXISTS (SELECT 1 FROM {R.WEAPON_CODES} w WHERE list_contains({R.tokens('r.mocodes')}, w.mo_code)) "
    f"THEN 1 ELSE 0 END AS weapon FROM {_SUMMARY_ROWS} r) GROUP BY ALL"
)
