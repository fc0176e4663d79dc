"""Plan checks: the physical plans keep the properties the reports rely on at scale.

Scans read only the needed columns; aggregations combine map-side before their shuffle;
per-year rankings limit rows before the shuffle; lookups never shuffle the report rows;
Python runs only where a user function or the vectorised nearest-station step needs it.
"""

from __future__ import annotations

import re

import pytest

from caseload.plans import codes, income, precincts, quality, stations, victims
from caseload.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.fixture(scope="module")
def tables(small_dir):
    return small_dir


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(precincts.top_precincts(spark, tables))
    for schema in read_schemas(plan):
        assert {f.split(":")[0] for f in schema.split(",")} == {"date_occ", "area_name", "status_desc"}


def test_phrase_filter_reaches_the_scan(spark, tables):
    plan = plan_of(victims.victim_age_groups(spark, tables))
    assert "DataFilters: [isnotnull(crm_cd_desc" in plan
    for schema in read_schemas(plan):
        assert {f.split(":")[0] for f in schema.split(",")} == {"crm_cd_desc", "vict_age"}


@pytest.mark.parametrize(
    "job",
    [
        victims.victim_age_groups,
        precincts.precinct_year_closure_totals,
        precincts.precinct_year_summary,
        codes.mo_code_frequency,
        stations.weapon_crimes_by_station,
        quality.revised_reports,
        lambda spark, d: quality.repeated_rows(read_table(spark, d, "incidents_2010s")),
    ],
)
def test_aggregations_combine_before_the_shuffle(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "partial_" in plan, "expected a map-side partial aggregate"


def test_top_k_limits_rows_before_the_shuffle(spark, tables):
    plan = plan_of(precincts.top_precincts(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_weapon_report_rows_are_not_shuffled_before_aggregation(spark, tables):
    plan = plan_of(stations.weapon_crimes_by_station(spark, tables))
    # Exchanges: one for the per-station aggregate, one for the final ordering.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan  # code list and stations are plan constants


def test_python_runs_only_where_needed(spark, tables):
    assert "ArrowEvalPython" not in plan_of(victims.victim_age_groups(spark, tables))
    assert "ArrowEvalPython" not in plan_of(precincts.top_precincts(spark, tables))
    assert "ArrowEvalPython" not in plan_of(income.income_per_person(spark, tables))
    assert "BatchEvalPython" not in plan_of(victims.victim_age_groups_udf(spark, tables))
    assert "ArrowEvalPython" in plan_of(victims.victim_age_groups_udf(spark, tables))


def test_answers_do_not_depend_on_partitioning(spark, tables):
    from caseload.sources import incident_reports

    reports = incident_reports(spark, tables, columns=["date_occ", "area_name", "status_desc"])
    a = precincts.closure_totals(reports).collect()
    b = precincts.closure_totals(reports.repartition(7)).collect()

    def key(r):
        return (r["year"] is None, r["year"] or 0, r["precinct"] is None, r["precinct"] or "")

    assert sorted(a, key=key) == sorted(b, key=key)
