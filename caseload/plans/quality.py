"""Data-quality reports on the incident tables: defects, repeats, revisions and spelling variants.

Everything is a grouped aggregation. Comparisons between the two period files use
distinct (key, value) rows and counts, never per-key collected lists, so a report number
or precinct holding a large share of the rows is handled by map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import event_timestamp, is_located, normalize_blanks, number, whole_number
from caseload.plans import reference_sql as R
from caseload.sources import PERIOD_TABLES, read_table, stack, work_path, write_table

# Names of the defect checks in the quality summary, in report order.
QUALITY_CHECKS = (
    "date_occ_unparsed",
    "age_missing",
    "age_zero_or_negative",
    "area_name_null",
    "status_null_or_empty",
    "mocodes_null",
    "unlocated",
    "repeated_row",
)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with ``copies``, their row count."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def _row_digest(df: DataFrame) -> Column:
    """256-bit digest of a whole row; a null and an empty text differ, and so do shifted values."""
    parts = []
    for name in df.columns:
        text = F.col(f"`{name}`").cast("string")
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def defect_counts(reports: DataFrame) -> DataFrame:
    """``source, check, rows`` for each defect check of each source table (0 when none fail).

    ``reports`` holds the rows of all source tables with a ``source`` column. One scan reduces
    each row to its digest and one number whose bits are the failed value checks. Rows are
    counted per digest, so copies show and no whole row crosses the network.
    """
    status = F.trim("status_desc")
    checks = [
        event_timestamp("date_occ").isNull(),
        whole_number("vict_age").isNull(),
        F.coalesce(whole_number("vict_age") <= 0, F.lit(False)),
        F.trim("area_name").isNull(),
        status.isNull() | (status == ""),
        F.col("mocodes").isNull(),
        ~F.coalesce(is_located(number("lat"), number("lon")), F.lit(False)),
    ]
    failed = sum((F.when(check, 1 << bit).otherwise(0) for bit, check in enumerate(checks)), F.lit(0))
    rows = reports.select("source", _row_digest(reports).alias("digest"), failed.alias("failed"))
    counted = rows.groupBy("source", "digest", "failed").agg(F.count(F.lit(1)).alias("copies"))
    measures = [F.when(F.col("failed").bitwiseAND(1 << bit) != 0, F.col("copies")).otherwise(0) for bit in range(len(checks))]
    measures.append(F.col("copies") - 1)
    wide = counted.groupBy("source").agg(*[F.sum(m).alias(name) for m, name in zip(measures, QUALITY_CHECKS, strict=True)])
    return wide.unpivot("source", list(QUALITY_CHECKS), "check", "rows")


def incident_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each known defect check, per period table."""
    tables = [read_table(spark, tables_dir, t).withColumn("source", F.lit(s)) for s, t in PERIOD_TABLES.items()]
    counts = defect_counts(stack(tables))
    # A table without rows has no group, but its checks still count as passed.
    rows = [(source, check) for source in PERIOD_TABLES for check in QUALITY_CHECKS]
    expected = spark.createDataFrame(rows, "source string, check string")
    return expected.join(counts, ["source", "check"], "left").select("source", "check", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def shared_numbers(tables: Sequence[DataFrame], task_rows: int = 1_000_000) -> DataFrame:
    """Each ``dr_no`` that more than one of ``tables`` holds, once.

    Tasks group about ``task_rows`` rows each. Numbers shuffle to so few bytes that Spark, which
    goes by bytes, would put very many of them into one task.
    """
    rows = stack([t.select("dr_no", F.lit(side).alias("side")) for side, t in enumerate(tables)])
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = rows.repartition(max(least, -(-rows.count() // task_rows)), "dr_no").groupBy("dr_no")
    return held.agg(F.min("side").alias("first"), F.max("side").alias("last")).filter("first < last and dr_no is not null").select("dr_no")


def revised_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers present in both period tables, with row counts and which fields changed.

    A field changed when the set of its trimmed values (null included) differs between
    the two tables: some value appears on one side only. Only the report numbers of
    both tables are examined in detail: numbers are first grouped to see which tables hold
    them, and only the rows of shared numbers, usually a small share, are kept
    (checkpointed once) and go on to the per-value comparison.
    """
    fields = ["status_desc", "area_name", "date_occ"]
    tables = [read_table(spark, tables_dir, t).select("dr_no", *fields) for t in PERIOD_TABLES.values()]
    shared = shared_numbers(tables)
    # The rows of shared numbers feed two aggregations; writing them once to the shared
    # checkpoint folder computes the key join once and cuts lineage for both.
    rows = stack(
        [t.join(shared, on="dr_no", how="left_semi").withColumn("side", F.lit(side)) for side, t in enumerate(tables)]
    ).checkpoint()
    counts = rows.groupBy("dr_no").agg(
        F.sum(F.when(F.col("side") == 0, 1).otherwise(0)).cast("bigint").alias("early_rows"),
        F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).cast("bigint").alias("late_rows"),
    )
    values = rows.select(
        "dr_no",
        "side",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.trim(f).alias("value")) for f in fields])).alias("_v"),
    ).select("dr_no", "side", "_v.field", "_v.value")
    sides_per_value = values.groupBy("dr_no", "field", "value").agg(F.countDistinct("side").alias("_sides"))
    changed = (
        sides_per_value.groupBy("dr_no")
        .pivot("field", fields)
        .agg(F.max(F.col("_sides") == 1))
    )
    out = counts.join(changed, on="dr_no", how="left")
    return out.select(
        "dr_no",
        "early_rows",
        "late_rows",
        F.coalesce(F.col("status_desc"), F.lit(False)).alias("status_changed"),
        F.coalesce(F.col("area_name"), F.lit(False)).alias("area_changed"),
        F.coalesce(F.col("date_occ"), F.lit(False)).alias("date_changed"),
    )


def crime_description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence descriptions differing only in case or blank spacing, grouped by normalized text."""
    parts = [read_table(spark, tables_dir, t).select("crm_cd_desc") for t in PERIOD_TABLES.values()]
    rows = stack(parts).where(F.col("crm_cd_desc").isNotNull())
    spellings = rows.groupBy("crm_cd_desc").agg(F.count(F.lit(1)).alias("_n"))
    grouped = spellings.groupBy(normalize_blanks("crm_cd_desc").alias("normalized")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("reports")
    )
    return grouped.where(F.col("variants") > 1)


def precinct_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(area, area_name) pairs as stored, for areas written with more than one distinct name."""
    parts = [read_table(spark, tables_dir, t).select("area", "area_name") for t in PERIOD_TABLES.values()]
    pairs = stack(parts).where(F.col("area_name").isNotNull()).groupBy("area", "area_name").agg(
        F.count(F.lit(1)).alias("reports")
    )
    multi = pairs.groupBy("area").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") > 1).select("area")
    return pairs.join(multi, on="area", how="left_semi")


def dedupe_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write each period table without repeated rows under ``out_dir``; return the repeated groups.

    Each table is grouped once on all its columns, which also counts the copies. The groups are
    stored, and both the clean table and the report of repeated rows are read from there.
    """
    repeated = []
    for source, table in PERIOD_TABLES.items():
        df = read_table(spark, tables_dir, table)
        groups = repeated_rows(df).checkpoint()
        write_table(groups.select(*df.columns), out_dir, table)
        repeated.append(groups.where("copies > 1").select(F.lit(source).alias("source"), "dr_no", "copies"))
    return stack(repeated)


def dedupe_incident_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove exact repeated rows from each period table; report each repeated group's copies."""
    return dedupe_tables(spark, tables_dir, out_dir or work_path(spark, "deduped"))


def _defects_sql(source: str, table: str) -> str:
    checks = {
        "date_occ_unparsed": f"({R.strict_ts('date_occ')}) IS NULL",
        "age_missing": f"({R.whole_age('vict_age')}) IS NULL",
        "age_zero_or_negative": f"coalesce(({R.whole_age('vict_age')}) <= 0, false)",
        "area_name_null": "area_name IS NULL",
        "status_null_or_empty": "trim(status_desc) IS NULL OR trim(status_desc) = ''",
        "mocodes_null": "mocodes IS NULL",
        "unlocated": f"NOT coalesce({R.located('lat', 'lon')}, false)",
    }
    selects = [
        f"SELECT '{source}' AS source, '{name}' AS \"check\", CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS rows FROM {table}"
        for name, cond in checks.items()
    ]
    selects.append(
        f"SELECT '{source}', 'repeated_row', CAST((SELECT count(*) FROM {table}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)"
    )
    return " UNION ALL ".join(selects)


INCIDENT_QUALITY_SUMMARY_SQL = " UNION ALL ".join(_defects_sql(s, t) for s, t in PERIOD_TABLES.items())
_SIDES = (
    "(SELECT dr_no, 0 AS side, trim(status_desc) AS s, trim(area_name) AS a, trim(date_occ) AS d FROM incidents_2010s "
    "UNION ALL SELECT dr_no, 1, trim(status_desc), trim(area_name), trim(date_occ) FROM incidents_2020s)"
)


def _changed_sql(col: str) -> str:
    return (
        f"(SELECT dr_no, bool_or(n = 1) AS ch FROM (SELECT dr_no, {col}, count(DISTINCT side) AS n FROM {_SIDES} "
        "GROUP BY ALL) GROUP BY dr_no)"
    )


REVISED_REPORTS_SQL = (
    "SELECT c.dr_no, c.early_rows, c.late_rows, s.ch AS status_changed, a.ch AS area_changed, d.ch AS date_changed "
    "FROM (SELECT dr_no, count(*) FILTER (WHERE side = 0) AS early_rows, count(*) FILTER (WHERE side = 1) AS late_rows "
    f"FROM {_SIDES} GROUP BY dr_no HAVING early_rows > 0 AND late_rows > 0) c "
    f"JOIN {_changed_sql('s')} s USING (dr_no) JOIN {_changed_sql('a')} a USING (dr_no) "
    f"JOIN {_changed_sql('d')} d USING (dr_no)"
)
CRIME_DESCRIPTION_VARIANTS_SQL = (
    "SELECT normalized, count(DISTINCT crm_cd_desc) AS variants, count(*) AS reports FROM "
    "(SELECT crm_cd_desc, lower(trim(regexp_replace(crm_cd_desc, ' +', ' ', 'g'))) AS normalized FROM "
    "(SELECT crm_cd_desc FROM incidents_2010s UNION ALL SELECT crm_cd_desc FROM incidents_2020s) "
    "WHERE crm_cd_desc IS NOT NULL) GROUP BY ALL HAVING count(DISTINCT crm_cd_desc) > 1"
)
PRECINCT_NAME_VARIANTS_SQL = (
    "SELECT area, area_name, count(*) AS reports FROM (SELECT area, area_name FROM incidents_2010s UNION ALL "
    "SELECT area, area_name FROM incidents_2020s) WHERE area_name IS NOT NULL GROUP BY area, area_name "
    "QUALIFY count(*) OVER (PARTITION BY area) > 1"
)
DEDUPE_INCIDENT_REPORTS_SQL = (
    "SELECT '2010s' AS source, dr_no, copies FROM (SELECT *, count(*) AS copies FROM incidents_2010s GROUP BY ALL) "
    "WHERE copies > 1 UNION ALL SELECT '2020s', dr_no, copies FROM "
    "(SELECT *, count(*) AS copies FROM incidents_2020s GROUP BY ALL) WHERE copies > 1"
)
