"""Ingest and maintenance jobs: raw files to stored tables, typed tables, upserts, report runs.

Ingest reads every column as text, strips blanks from column names, trims every text
value in one projection and writes one Parquet table per input, replacing earlier
output. These are map-only jobs: no shuffle. Jobs that write take an output folder; the
registered versions default to a fresh folder under the session's shared checkpoint
directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import event_timestamp, number, tokens, whole_number
from caseload.operators import DEFAULT_MAX_BROADCAST_ROWS, bounded_row_count
from caseload.plans import reference_sql as R
from caseload.plans.stations import split_code_text
from caseload.sources import (
    INCIDENT_SCHEMA,
    PERIOD_TABLES,
    clean_names,
    incident_reports,
    read_csv,
    read_lines,
    read_table,
    select_or_null,
    stack,
    trim_values,
    work_path,
    write_table,
)

# Columns whose text is an integer identifier, stored as bigint.
INTEGER_COLUMNS = ("dr_no", "objectid")


def clean_table(df: DataFrame, integer_columns: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Strip column names, trim text values and store integer identifiers as bigint."""
    out = trim_values(clean_names(df))
    casts = {c: whole_number(c, "bigint") for c in integer_columns if c in out.columns and dict(out.dtypes)[c] == "string"}
    return out.withColumns(casts) if casts else out


def ingest_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Clean each named table and write it under ``out_dir``, replacing earlier output."""
    return {name: write_table(clean_table(df), out_dir, name) for name, df in tables.items()}


def ingest_csv(spark: SparkSession, sources: Mapping[str, str], out_dir: str, sep: str = ",") -> dict[str, str]:
    """Convert named CSV files (with header, every column read as text) to cleaned Parquet tables."""
    return ingest_tables({name: read_csv(spark, path, sep=sep) for name, path in sources.items()}, out_dir)


def ingest_codes(lines: DataFrame, out_dir: str, name: str = "mo_codes") -> str:
    """Convert code-list lines to a ``mo_code, description`` table written under ``out_dir``."""
    return write_table(split_code_text(lines), out_dir, name)


def ingest_code_file(spark: SparkSession, path: str, out_dir: str, name: str = "mo_codes") -> str:
    """Read a code-list text file one row per line and write its code table."""
    return ingest_codes(read_lines(spark, path), out_dir, name)


def _ingest_one(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None, purpose: str) -> DataFrame:
    out_dir = out_dir or work_path(spark, purpose)
    paths = ingest_tables({table: read_table(spark, tables_dir, table)}, out_dir)
    return spark.read.parquet(paths[table])


def ingest_incident_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both period tables cleaned and trimmed, one table each; return them stacked with ``source``."""
    out_dir = out_dir or work_path(spark, "incidents")
    paths = ingest_tables({t: read_table(spark, tables_dir, t) for t in PERIOD_TABLES.values()}, out_dir)
    parts = []
    for source, table in PERIOD_TABLES.items():
        df = spark.read.parquet(paths[table])
        parts.append(df.select(F.lit(source).alias("source"), *df.columns))
    return stack(parts)


def ingest_station_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the police station table with clean names and trimmed text."""
    return _ingest_one(spark, tables_dir, "police_stations", out_dir, "stations")


def ingest_income_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the income-by-ZIP table with clean names and trimmed text."""
    return _ingest_one(spark, tables_dir, "income_by_zip", out_dir, "income")


def ingest_census_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the census-by-ZIP table with clean names and trimmed text."""
    return _ingest_one(spark, tables_dir, "census_by_zip", out_dir, "census")


def ingest_code_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the code list as a two-column table of code and description."""
    out_dir = out_dir or work_path(spark, "codes")
    return spark.read.parquet(ingest_codes(read_table(spark, tables_dir, "mo_code_lines"), out_dir))


TASK_BYTES = "64m"  # of small files that one task reads together


def convert_files(spark: SparkSession, csv_files: Mapping[str, str], code_files: Mapping[str, str], out_dir: str) -> dict[str, str]:
    """Convert CSV files and code-list text files to stored tables of text columns; return the path of each.

    Names and values lose outer spaces and nothing else. Values of CSV files may hold line breaks.
    """
    tables = {name: trim_values(clean_names(read_csv(spark, path, multi_line=True))) for name, path in csv_files.items()}
    tables |= {name: split_code_text(read_lines(spark, path)) for name, path in code_files.items()}
    # One task reads whole files, and the session may let it take many; large ones get a task each.
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, TASK_BYTES)
    try:
        return {name: write_table(df, out_dir, name) for name, df in tables.items()}
    finally:
        spark.conf.set(size, before)


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per text column of ``table``: its rows, filled values and distinct filled values."""
    columns = [(F.lit(c).alias("column_name"), F.nullif(F.col(f"`{c}`"), F.lit("")).alias("value")) for c in table.columns]
    counts = table.select(F.inline(F.array(*[F.struct(*c) for c in columns]))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    # Columns of an empty table are listed too.
    names = F.explode(F.array(*[F.lit(c) for c in table.columns]))
    none = table.sparkSession.range(0, 1, 1, 1).select(names.alias("column_name"), F.lit(None).cast("string"), F.lit(0))
    return counts.union(none).groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
    )


def ingest_period_files(spark: SparkSession, files: Mapping[str, str], out_dir: str) -> str:
    """Store Parquet files of reports, given by source label, as one table; return its path.

    Columns are matched by name. One that a file lacks is null for its rows; only ``dr_no`` is
    required. Text loses outer spaces.
    """
    parts = []
    for source, path in files.items():
        df = clean_names(spark.read.parquet(path))
        if "dr_no" not in df.columns:
            raise ValueError(f"{path} has no column dr_no")
        parts.append(trim_values(select_or_null(df, INCIDENT_SCHEMA)).select(F.lit(source).alias("source"), "*"))
    return write_table(stack(parts), out_dir, "reports")


# Columns of the typed incident table, in order.
TYPED_COLUMNS = (
    "source", "dr_no", "occurred", "reported", "area_name", "crm_cd_desc", "vict_age", "status_desc", "mo_codes",
    "lat", "lon",
)


def typed_reports(reports: DataFrame) -> DataFrame:
    """Declared types over stacked raw reports, with a ``reason`` (null for a valid row)."""
    typed = reports.select(
        "source",
        F.col("dr_no").cast("bigint").alias("dr_no"),
        event_timestamp("date_occ", lenient=True).alias("occurred"),
        event_timestamp("date_rptd", lenient=True).alias("reported"),
        F.trim("area_name").alias("area_name"),
        F.trim("crm_cd_desc").alias("crm_cd_desc"),
        whole_number("vict_age").alias("vict_age"),
        F.trim("status_desc").alias("status_desc"),
        tokens("mocodes").alias("mo_codes"),
        number("lat").alias("lat"),
        number("lon").alias("lon"),
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("occurred").isNull(), F.lit("date_occ does not parse")),
        F.when(F.col("area_name").isNull(), F.lit("area_name is missing")),
    )
    return typed.withColumn("reason", F.when(reason != "", reason))


def clean_reports(reports: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write typed rows as the table ``reports``, parted by ``valid``; return the valid and the quarantined rows.

    Both parts are written in one pass over the raw rows; quarantined rows carry a ``reason``.
    """
    typed = typed_reports(reports).withColumn("valid", F.col("reason").isNull())
    path = f"{out_dir.rstrip('/')}/reports.parquet"
    typed.write.mode("overwrite").partitionBy("valid").parquet(path)
    written = reports.sparkSession.read.schema(typed.schema).parquet(path)
    return written.where("valid").select(*TYPED_COLUMNS), written.where("not valid").drop("valid")


def clean_incident_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed incident table from both periods; rows failing validation are set aside with a reason."""
    good, _ = clean_reports(incident_reports(spark, tables_dir), out_dir or work_path(spark, "clean"))
    return good


# Columns kept in the current report table, in order.
CURRENT_COLUMNS = (
    "dr_no", "source", "date_occ", "date_rptd", "area_name", "crm_cd_desc", "status_desc", "mocodes", "lat", "lon",
)


def _latest_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    value_cols = [c for c in CURRENT_COLUMNS if c != "dr_no"]
    cand = current.select(*CURRENT_COLUMNS).withColumn("_prio", F.lit(0)).unionByName(
        updates.select(*CURRENT_COLUMNS).withColumn("_prio", F.lit(1))
    )
    order = F.struct("_prio", event_timestamp("date_rptd").alias("_ts"), "date_rptd")
    best = cand.groupBy("dr_no").agg(F.max_by(F.struct(*value_cols), order).alias("_r"))
    return best.select("dr_no", *[F.col(f"_r.{c}").alias(c) for c in value_cols])


def merge_reports(
    current: DataFrame, updates: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """One row per report number: the update's version when it has one, else the current one.

    ``current`` holds one row per report number, as this function writes it. Among rows
    of the winning side the latest ``date_rptd`` wins, equal and unreadable times going by their
    text, by one grouped ``max_by``
    (partially aggregated before the shuffle, so a report number shared by many rows
    never gathers them in one task). When the update batch touches a bounded number of
    report numbers, that key set is broadcast: untouched current rows pass through
    where they lie, with no shuffle, and only touched numbers are regrouped. Otherwise
    both tables are grouped by report number.
    """
    keys = updates.select("dr_no").distinct()
    if bounded_row_count(keys, max_broadcast_rows) > max_broadcast_rows:
        return _latest_versions(current, updates)
    small = F.broadcast(keys)
    untouched = current.join(small, on="dr_no", how="left_anti").select(*CURRENT_COLUMNS)
    touched = current.join(small, on="dr_no", how="left_semi")
    return untouched.unionByName(_latest_versions(touched, updates))


def upsert_into(spark: SparkSession, table_path: str, updates: DataFrame, new_path: str) -> str:
    """Merge ``updates`` into the report table at ``table_path`` by report number; write to ``new_path``.

    Matching numbers are updated and new ones inserted. A missing table counts as empty.
    The merged version goes to a new folder, since Spark cannot overwrite a table it is
    reading.
    """
    try:
        current = spark.read.parquet(table_path)
    except AnalysisException:
        current = updates.limit(0).select(*CURRENT_COLUMNS)
    merge_reports(current, updates).write.mode("overwrite").parquet(new_path)
    return new_path


def upsert_incident_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the earlier period into the report table, then merge the later period into it."""
    out_dir = out_dir or work_path(spark, "current")
    versions = []
    for source, table in PERIOD_TABLES.items():
        updates = read_table(spark, tables_dir, table).withColumn("source", F.lit(source))
        previous = versions[-1] if versions else f"{out_dir}/v0"
        versions.append(upsert_into(spark, previous, updates, f"{out_dir}/v{len(versions) + 1}"))
    return spark.read.parquet(versions[-1])


def run_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the four headline reports over the whole input and write each to its own folder.

    Returns ``report, row_count`` read back from the written outputs.
    """
    from caseload.plans.income import income_per_person
    from caseload.plans.precincts import top_precincts
    from caseload.plans.stations import weapon_crimes_by_station
    from caseload.plans.victims import victim_age_groups

    jobs = {
        "victim_age_groups": victim_age_groups,
        "top_precincts": top_precincts,
        "income_per_person": income_per_person,
        "weapon_crimes_by_station": weapon_crimes_by_station,
    }
    counts = []
    for name, job in jobs.items():
        path = write_table(job(spark, tables_dir), out_dir, name)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        ))
    return stack(counts)


def run_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run and write the four headline reports; one row per report with its written row count."""
    return run_reports(spark, tables_dir, out_dir or work_path(spark, "reports"))


def _trimmed_sql(table: str, columns: str) -> str:
    return "SELECT " + ", ".join(f"trim({c}) AS {c}" for c in columns.split(", ")) + f" FROM {table}"


_INCIDENT_TEXT = (
    "date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, "
    "vict_descent, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon"
)
INGEST_INCIDENT_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, dr_no, " + ", ".join(f"trim({c}) AS {c}" for c in _INCIDENT_TEXT.split(", ")) + f" FROM {t}"
    for s, t in PERIOD_TABLES.items()
)
INGEST_STATION_TABLE_SQL = (
    "SELECT objectid, trim(division) AS division, trim(location) AS location, trim(prec) AS prec, trim(x) AS x, "
    "trim(y) AS y FROM police_stations"
)
INGEST_INCOME_TABLE_SQL = _trimmed_sql("income_by_zip", "zip_code, community, median_income")
INGEST_CENSUS_TABLE_SQL = _trimmed_sql(
    "census_by_zip",
    "zip_code, total_population, median_age, total_males, total_females, total_households, average_household_size",
)
INGEST_CODE_LIST_SQL = f"SELECT {R.code_part('value')} AS mo_code, {R.description_part('value')} AS description FROM mo_code_lines"
CLEAN_INCIDENT_REPORTS_SQL = (
    "SELECT * FROM (SELECT source, dr_no, "
    f"{R.either_ts('date_occ')} AS occurred, {R.either_ts('date_rptd')} AS reported, trim(area_name) AS area_name, "
    f"trim(crm_cd_desc) AS crm_cd_desc, {R.whole_age('vict_age')} AS vict_age, trim(status_desc) AS status_desc, "
    f"CASE WHEN mocodes IS NOT NULL THEN {R.tokens('mocodes')} END AS mo_codes, {R.number('lat')} AS lat, "
    f"{R.number('lon')} AS lon FROM {R.reports('dr_no, date_occ, date_rptd, area_name, crm_cd_desc, vict_age, status_desc, mocodes, lat, lon')}) "
    "WHERE occurred IS NOT NULL AND area_name IS NOT NULL"
)
_UPSERT_COLS = "dr_no, date_occ, date_rptd, area_name, crm_cd_desc, status_desc, mocodes, lat, lon"
UPSERT_INCIDENT_REPORTS_SQL = (
    "SELECT dr_no, source, date_occ, date_rptd, area_name, crm_cd_desc, status_desc, mocodes, lat, lon FROM "
    "(SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY prio DESC, ts DESC NULLS LAST, date_rptd DESC NULLS LAST) AS rn FROM "
    f"(SELECT {_UPSERT_COLS}, '2010s' AS source, 0 AS prio, {R.strict_ts('date_rptd')} AS ts FROM incidents_2010s "
    f"UNION ALL SELECT {_UPSERT_COLS}, '2020s', 1, {R.strict_ts('date_rptd')} FROM incidents_2020s)) WHERE rn = 1"
)


def _run_all_reports_sql() -> str:
    from caseload.plans.income import INCOME_PER_PERSON_SQL
    from caseload.plans.precincts import TOP_PRECINCTS_SQL
    from caseload.plans.stations import WEAPON_CRIMES_BY_STATION_SQL
    from caseload.plans.victims import VICTIM_AGE_GROUPS_SQL

    reports = {
        "victim_age_groups": VICTIM_AGE_GROUPS_SQL,
        "top_precincts": TOP_PRECINCTS_SQL,
        "income_per_person": INCOME_PER_PERSON_SQL,
        "weapon_crimes_by_station": WEAPON_CRIMES_BY_STATION_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})" for name, sql in reports.items())


# Each written report's row count equals the row count of that report's own SQL.
RUN_ALL_REPORTS_SQL = _run_all_reports_sql()
