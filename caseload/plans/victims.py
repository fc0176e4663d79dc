"""Victim age-group reports: how many aggravated assaults hit each victim age group.

Rows of both period tables are filtered by a case-insensitive phrase in the offence
description, victim ages are read as whole numbers and bucketed, and rows are counted
per group. A group seen in only one period keeps its full count because both periods
are stacked before a single (map-side combined) aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import AGE_GROUP_BOUNDS, AGE_GROUP_LABELS, age_group, event_year, has_phrase, map_column, whole_number
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports

# Offence-description phrase that marks an aggravated assault (matched ignoring case).
AGGRAVATED_ASSAULT = "aggravated assault"

_READ = ["dr_no", "crm_cd_desc", "vict_age", "date_occ", "area_name"]


def _sorted(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("victim_count").desc(), F.col("age_group").asc())


def assault_rows(reports: DataFrame, phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """Rows whose offence description contains ``phrase`` ignoring case; null never matches."""
    return reports.where(has_phrase("crm_cd_desc", phrase))


def age_group_counts(
    reports: DataFrame,
    missing: str | None = "Elders",
    phrase: str = AGGRAVATED_ASSAULT,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Victims per age group (and optional extra keys) among rows matching ``phrase``.

    ``missing`` labels a null or non-integer age; ``None`` drops those rows instead.
    """
    label = age_group(whole_number("vict_age"), missing)
    rows = assault_rows(reports, phrase).select(*by, label.alias("age_group"))
    if missing is None:
        rows = rows.where(F.col("age_group").isNotNull())
    keys = [c for c in rows.columns]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("victim_count"))


def age_classifier(
    bounds: Sequence[int] = AGE_GROUP_BOUNDS,
    labels: Sequence[str] = AGE_GROUP_LABELS,
    missing: str = "Unknown",
) -> Callable[[str | None], str]:
    """A Python ``age text -> label`` function: ``labels[i]`` below ``bounds[i]``, the last label above.

    A null or non-integer age (``X``, ``24.5``) gets ``missing``. The function is built
    here, not defined at module level, so Spark ships it to executors by value: workers
    need no copy of this package to run it.
    """
    bounds, labels = tuple(bounds), tuple(labels)
    whole = re.compile(r"[+-]?[0-9]+")

    def classify(text: str | None) -> str:
        if text is None:
            return missing
        t = text.strip(" ")
        if not whole.fullmatch(t):
            return missing
        age = int(t)
        if not -(2**31) <= age < 2**31:
            return missing
        for bound, label in zip(bounds, labels):
            if age < bound:
                return label
        return labels[-1]

    return classify


# Default user classifier: Kids below 18, Young Adults to 24, Adults to 64, Elders from 65,
# Unknown for a null or non-integer age.
classify_age = age_classifier()


def classifier_column(classify: Callable[[str | None], str]) -> Callable[[Column], Column]:
    """Wrap a Python ``text -> label`` function as an Arrow-batched column function; errors give Unknown."""
    return lambda c: map_column(c, classify, "string", fallback="Unknown")


def age_group_counts_with(
    reports: DataFrame,
    classify: Callable[[str | None], str] = classify_age,
    phrase: str = AGGRAVATED_ASSAULT,
) -> DataFrame:
    """Victims per label, the label given per row by a user-supplied Python function of the age text.

    The function runs in Arrow batches on the rows that pass the phrase filter, which is
    pushed below it so only matching rows cross into Python.
    """
    label = classifier_column(classify)(F.col("vict_age"))
    rows = assault_rows(reports, phrase).select(label.alias("age_group"))
    return rows.groupBy("age_group").agg(F.count(F.lit(1)).alias("victim_count"))


def victim_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggravated-assault victims per age group; a missing age counts as Elders."""
    return _sorted(age_group_counts(incident_reports(spark, tables_dir, columns=_READ), missing="Elders"))


def victim_age_groups_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As victim_age_groups, classified by a Python function; a missing age is Unknown."""
    return _sorted(age_group_counts_with(incident_reports(spark, tables_dir, columns=_READ)))


def victim_age_groups_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As victim_age_groups, leaving out rows whose age is missing or not a whole number."""
    return _sorted(age_group_counts(incident_reports(spark, tables_dir, columns=_READ), missing=None))


def victim_age_groups_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggravated-assault victims per strict occurrence year and age group (Unknown for missing)."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    return age_group_counts(reports, missing="Unknown", by=[event_year("date_occ").alias("year")])


def victim_age_groups_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggravated-assault victims per trimmed precinct name and age group (Unknown for missing)."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    return age_group_counts(reports, missing="Unknown", by=[F.trim("area_name").alias("precinct")])


def report_age_group(spark: SparkSession, tables_dir: str, missing: str = "Unknown") -> DataFrame:
    """Every report's victim age (null when missing) and age group, ``missing`` labelling a missing age."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    age = whole_number("vict_age")
    return reports.select("dr_no", age.alias("age"), age_group(age, missing).alias("age_group"))


_ASSAULTS = R.reports("crm_cd_desc, vict_age, date_occ, area_name")
_PHRASE = f"lower(crm_cd_desc) LIKE '%{AGGRAVATED_ASSAULT}%'"


def _groups_sql(missing: str | None, keys: str = "", drop_missing: bool = False) -> str:
    keys_sel = f"{keys}, " if keys else ""
    where = f" AND ({R.whole_age('vict_age')}) IS NOT NULL" if drop_missing else ""
    return (
        f"SELECT {keys_sel}age_group, count(*) AS victim_count FROM "
        f"(SELECT {keys_sel}{R.age_group('vict_age', missing)} AS age_group FROM {_ASSAULTS} "
        f"WHERE {_PHRASE}{where}) GROUP BY ALL ORDER BY victim_count DESC, age_group"
    )


VICTIM_AGE_GROUPS_SQL = _groups_sql("Elders")
VICTIM_AGE_GROUPS_UDF_SQL = _groups_sql("Unknown")
VICTIM_AGE_GROUPS_KNOWN_SQL = _groups_sql(None, drop_missing=True)
VICTIM_AGE_GROUPS_BY_YEAR_SQL = (
    f"SELECT year, age_group, count(*) AS victim_count FROM (SELECT {R.strict_year('date_occ')} AS year, "
    f"{R.age_group('vict_age', 'Unknown')} AS age_group FROM {_ASSAULTS} WHERE {_PHRASE}) GROUP BY ALL"
)
VICTIM_AGE_GROUPS_BY_PRECINCT_SQL = (
    f"SELECT precinct, age_group, count(*) AS victim_count FROM (SELECT trim(area_name) AS precinct, "
    f"{R.age_group('vict_age', 'Unknown')} AS age_group FROM {_ASSAULTS} WHERE {_PHRASE}) GROUP BY ALL"
)
REPORT_AGE_GROUP_SQL = (
    f"SELECT dr_no, {R.whole_age('vict_age')} AS age, {R.age_group('vict_age', 'Unknown')} AS age_group "
    f"FROM {R.reports('dr_no, vict_age')}"
)
