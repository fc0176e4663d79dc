"""Every report that has reference SQL must return exactly what DuckDB returns for that SQL.

Each report runs on two inputs: the hand-built tables with odd rows and the odd copy
of the generated tables (nulls, repeated rows, repeated keys). Floats are compared to six
decimals, since trigonometry and summation order may differ in the last bits.
"""

from __future__ import annotations

import pytest
from helpers import duck_views, normalized, write_tables

from caseload.plans import addresses, cases, codes, income, ingest, leads, precincts, quality, stations, trends, victims, weekly
from caseload.streaming import bursts
from caseload.streaming import incidents as streams

CASES = {
    "victim_age_groups": (victims.victim_age_groups, victims.VICTIM_AGE_GROUPS_SQL),
    "victim_age_groups_udf": (victims.victim_age_groups_udf, victims.VICTIM_AGE_GROUPS_UDF_SQL),
    "victim_age_groups_known": (victims.victim_age_groups_known, victims.VICTIM_AGE_GROUPS_KNOWN_SQL),
    "victim_age_groups_by_year": (victims.victim_age_groups_by_year, victims.VICTIM_AGE_GROUPS_BY_YEAR_SQL),
    "victim_age_groups_by_precinct": (
        victims.victim_age_groups_by_precinct,
        victims.VICTIM_AGE_GROUPS_BY_PRECINCT_SQL,
    ),
    "report_age_group": (victims.report_age_group, victims.REPORT_AGE_GROUP_SQL),
    "top_precincts": (precincts.top_precincts, precincts.TOP_PRECINCTS_SQL),
    "top_precincts_sql": (precincts.top_precincts_sql, precincts.TOP_PRECINCTS_SQL),
    "top_precincts_exact": (precincts.top_precincts_exact, precincts.TOP_PRECINCTS_EXACT_SQL),
    "precinct_year_closure_totals": (
        precincts.precinct_year_closure_totals,
        precincts.PRECINCT_YEAR_CLOSURE_TOTALS_SQL,
    ),
    "precinct_closure_ranking": (precincts.precinct_closure_ranking, precincts.PRECINCT_CLOSURE_RANKING_SQL),
    "precinct_rank_trend": (precincts.precinct_rank_trend, precincts.PRECINCT_RANK_TREND_SQL),
    "precinct_year_summary": (precincts.precinct_year_summary, precincts.PRECINCT_YEAR_SUMMARY_SQL),
    "closure_rate_by_crime_type": (precincts.closure_rate_by_crime_type, precincts.CLOSURE_RATE_BY_CRIME_TYPE_SQL),
    "weapon_type_counts": (precincts.weapon_type_counts, precincts.WEAPON_TYPE_COUNTS_SQL),
    "report_delay_by_precinct": (precincts.report_delay_by_precinct, precincts.REPORT_DELAY_BY_PRECINCT_SQL),
    "report_year": (precincts.report_year, precincts.REPORT_YEAR_SQL),
    "late_filings_by_year": (precincts.late_filings_by_year, precincts.LATE_FILINGS_BY_YEAR_SQL),
    "weapon_code_list": (stations.weapon_code_list, stations.WEAPON_CODE_LIST_SQL),
    "weapon_crimes_by_station": (stations.weapon_crimes_by_station, stations.WEAPON_CRIMES_BY_STATION_SQL),
    "weapon_crimes_by_station_year": (
        stations.weapon_crimes_by_station_year,
        stations.WEAPON_CRIMES_BY_STATION_YEAR_SQL,
    ),
    "nearest_station_per_report": (stations.nearest_station_per_report, stations.NEAREST_STATION_PER_REPORT_SQL),
    "station_workload": (stations.station_workload, stations.STATION_WORKLOAD_SQL),
    "nearest_station_mismatch": (stations.nearest_station_mismatch, stations.NEAREST_STATION_MISMATCH_SQL),
    "station_pair_distances": (stations.station_pair_distances, stations.STATION_PAIR_DISTANCES_SQL),
    "grid_cell_density": (stations.grid_cell_density, stations.GRID_CELL_DENSITY_SQL),
    "located_report_counts": (stations.located_report_counts, stations.LOCATED_REPORT_COUNTS_SQL),
    "income_per_person": (income.income_per_person, income.INCOME_PER_PERSON_SQL),
    "income_per_person_valid": (income.income_per_person_valid, income.INCOME_PER_PERSON_VALID_SQL),
    "first_zip_results": (income.first_zip_results, income.FIRST_ZIP_RESULTS_SQL),
    "top_income_per_person_zips": (income.top_income_per_person_zips, income.TOP_INCOME_PER_PERSON_ZIPS_SQL),
    "zip_join_coverage": (income.zip_join_coverage, income.ZIP_JOIN_COVERAGE_SQL),
    "report_mo_codes": (codes.report_mo_codes, codes.REPORT_MO_CODES_SQL),
    "mo_code_frequency": (codes.mo_code_frequency, codes.MO_CODE_FREQUENCY_SQL),
    "unknown_mo_codes": (codes.unknown_mo_codes, codes.UNKNOWN_MO_CODES_SQL),
    "top_mo_codes_per_precinct": (codes.top_mo_codes_per_precinct, codes.TOP_MO_CODES_PER_PRECINCT_SQL),
    "incident_quality_summary": (quality.incident_quality_summary, quality.INCIDENT_QUALITY_SUMMARY_SQL),
    "revised_reports": (quality.revised_reports, quality.REVISED_REPORTS_SQL),
    "crime_description_variants": (quality.crime_description_variants, quality.CRIME_DESCRIPTION_VARIANTS_SQL),
    "precinct_name_variants": (quality.precinct_name_variants, quality.PRECINCT_NAME_VARIANTS_SQL),
    "dedupe_incident_reports": (quality.dedupe_incident_reports, quality.DEDUPE_INCIDENT_REPORTS_SQL),
    "ingest_incident_reports": (ingest.ingest_incident_reports, ingest.INGEST_INCIDENT_REPORTS_SQL),
    "ingest_station_table": (ingest.ingest_station_table, ingest.INGEST_STATION_TABLE_SQL),
    "ingest_income_table": (ingest.ingest_income_table, ingest.INGEST_INCOME_TABLE_SQL),
    "ingest_census_table": (ingest.ingest_census_table, ingest.INGEST_CENSUS_TABLE_SQL),
    "ingest_code_list": (ingest.ingest_code_list, ingest.INGEST_CODE_LIST_SQL),
    "clean_incident_reports": (ingest.clean_incident_reports, ingest.CLEAN_INCIDENT_REPORTS_SQL),
    "run_all_reports": (ingest.run_all_reports, ingest.RUN_ALL_REPORTS_SQL),
    "streaming_victim_age_groups": (streams.streaming_victim_age_groups, victims.VICTIM_AGE_GROUPS_UDF_SQL),
    "streaming_closure_totals": (streams.streaming_closure_totals, precincts.PRECINCT_YEAR_CLOSURE_TOTALS_SQL),
    "streaming_weapon_station_counts": (
        streams.streaming_weapon_station_counts,
        stations.WEAPON_CRIMES_BY_STATION_SQL,
    ),
    "incremental_incident_ingest": (streams.incremental_incident_ingest, streams.INCREMENTAL_INCIDENT_INGEST_SQL),
    "monthly_report_counts": (trends.monthly_report_counts, trends.MONTHLY_REPORT_COUNTS_SQL),
    "victim_profile_by_offence": (trends.victim_profile_by_offence, trends.VICTIM_PROFILE_BY_OFFENCE_SQL),
    "repeat_locations": (trends.repeat_locations, trends.REPEAT_LOCATIONS_SQL),
    "premises_closure_rates": (trends.premises_closure_rates, trends.PREMISES_CLOSURE_RATES_SQL),
    "victim_descent_by_precinct": (trends.victim_descent_by_precinct, trends.VICTIM_DESCENT_BY_PRECINCT_SQL),
    "precinct_report_spikes": (weekly.precinct_report_spikes, weekly.PRECINCT_REPORT_SPIKES_SQL),
    "time_to_closure_by_precinct": (cases.time_to_closure_by_precinct, cases.TIME_TO_CLOSURE_BY_PRECINCT_SQL),
    "open_cases_by_month": (cases.open_cases_by_month, cases.OPEN_CASES_BY_MONTH_SQL),
    "report_backlog_by_year": (cases.report_backlog_by_year, cases.REPORT_BACKLOG_BY_YEAR_SQL),
    "oldest_open_cases": (cases.oldest_open_cases, cases.OLDEST_OPEN_CASES_SQL),
    "nearest_solved_case": (leads.nearest_solved_case, leads.NEAREST_SOLVED_CASE_SQL),
    "address_changes_between_periods": (addresses.address_changes_between_periods, addresses.ADDRESS_CHANGES_BETWEEN_PERIODS_SQL),
    "misspelled_addresses": (addresses.misspelled_addresses, addresses.MISSPELLED_ADDRESSES_SQL),
    "crime_yearbook": (trends.crime_yearbook, trends.CRIME_YEARBOOK_SQL),
    "streaming_incident_bursts": (bursts.streaming_incident_bursts, bursts.STREAMING_INCIDENT_BURSTS_SQL),
    "weapon_types_by_station": (stations.weapon_types_by_station, stations.WEAPON_TYPES_BY_STATION_SQL),
}


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("built")))


@pytest.fixture(scope="module", params=["built", "odd"])
def tables_dir(request, built_dir, odd_dir) -> str:
    return {"built": built_dir, "odd": odd_dir}[request.param]


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, tables_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, tables_dir).collect()
    want = duck_views(tables_dir).execute(sql).fetchall()
    assert normalized(got) == normalized(want)


def test_upsert_keeps_the_latest_version_per_report(spark, tables_dir):
    """The chosen version is fixed up to ties on the filing time, which may pick any row."""
    got = ingest.upsert_incident_reports(spark, tables_dir).select("dr_no", "source", "date_rptd").collect()
    sql = f"SELECT dr_no, source, date_rptd FROM ({ingest.UPSERT_INCIDENT_REPORTS_SQL})"
    want = duck_views(tables_dir).execute(sql).fetchall()
    assert normalized(got) == normalized(want)
    assert len({r[0] for r in got}) == len(got)
