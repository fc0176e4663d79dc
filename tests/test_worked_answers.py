"""Answers worked out by hand from the rows in ``helpers``, independent of the reference SQL."""

from __future__ import annotations

import pytest
from helpers import normalized, write_tables

from caseload.plans import cases, codes, income, ingest, precincts, quality, stations, trends, victims

EXPECTED = {
    # Case 1001 closes after 45 days and case 1002, which names two precincts, after 53.
    cases.time_to_closure_by_precinct: [("Central", 2, 49.0, 49.0, 53), ("CENTRAL", 1, 53.0, 53.0, 53), ("Hills", 1, 0.0, 0.0, 0)],
    cases.report_backlog_by_year: [
        (2015, "Central", 5, 1, 1 / 5, 1 / 7), (2015, "CENTRAL", 2, 1, 1 / 2, 1 / 7), (2016, "Hills", 2, 1, 1 / 2, 1 / 2),
        (2018, "Harbor", 1, 0, 0.0, 0.0), (2021, "Central", 3, 2, 2 / 3, 2 / 3), (2022, "Hills", 1, 1, 1.0, 1.0),
        (None, "Harbor", 6, 2, 2 / 6, 2 / 7), (None, None, 1, 0, 0.0, 0.0),
    ],
    trends.victim_descent_by_precinct: [
        ("Central", "H", 8), ("CENTRAL", "H", 2), ("Harbor", "H", 7), ("Hills", "H", 3), (None, "H", 1),
    ],
    trends.premises_closure_rates: [("STREET", 21, 13, 1300 / 21)],
    victims.victim_age_groups_by_precinct: [
        ("CENTRAL", "Unknown", 2), ("Central", "Adults", 6), ("Central", "Unknown", 1), ("Harbor", "Kids", 4),
        ("Hills", "Adults", 1), ("Hills", "Elders", 1), ("Hills", "Young Adults", 1), (None, "Unknown", 1),
    ],
    victims.report_age_group: [
        *[(1001, 34, "Adults")] * 3, *[(1002, None, "Unknown")] * 2, (1003, 70, "Elders"), (1004, None, "Unknown"),
        *[(1005, 7, "Kids")] * 3, (1006, -1, "Kids"), (1007, 0, "Kids"), (1008, None, "Unknown"), (1009, 65, "Elders"),
        (1010, 18, "Young Adults"), (2001, 25, "Adults"), *[(2002, 64, "Adults")] * 2, (2003, 17, "Kids"),
        (2004, 44, "Adults"), (2005, 30, "Adults"),
    ],
    precincts.precinct_rank_trend: [
        (2015, "Central", 1, None, None), (2015, "CENTRAL", 2, None, None), (2016, "Hills", 1, None, None),
        (2018, "Harbor", 1, None, None), (2021, "Central", 1, None, None), (2022, "Hills", 1, None, None),
    ],
    precincts.precinct_year_summary: [
        (2015, "CENTRAL", 2, 1, 2, 2), (2015, "Central", 5, 4, 4, 4), (2016, "Hills", 2, 1, 2, 1), (2018, "Harbor", 1, 1, 0, 0),
        (2021, "Central", 3, 1, 3, 3), (2022, "Hills", 1, 0, 1, 0), (None, "Harbor", 6, 4, 4, 4), (None, None, 1, 1, 1, 1),
    ],
    precincts.closure_rate_by_crime_type: [("230", 21, 13, 1300 / 21)],
    precincts.weapon_type_counts: [("2010s", "WEAPON 200", 3, 100.0), ("2010s", None, 9, 500 / 9), ("2020s", None, 9, 500 / 9)],
    # Harbor: -303, 67, 69, 732 and 1097 days.
    precincts.report_delay_by_precinct: [
        ("CENTRAL", 2, 8.0, 15, 0), ("Central", 8, 1.0, 1, 0), ("Harbor", 5, 332.4, 1097, 4), ("Hills", 3, 1.0, 1, 0),
    ],
    precincts.late_filings_by_year: [(2015, 1, 1), (2016, 2, 1), (2018, 1, 1), (2019, 1, 1)],
    stations.grid_cell_density: [
        (3374, -11830, 2), (3375, -11829, 3), (3376, -11828, 1), (3404, -11825, 3), (3405, -11825, 1), (3406, -11826, 3),
        (3410, 0, 2), (3420, -11840, 2), (3421, -11841, 1),
    ],
    stations.located_report_counts: [("2010s", False, 2), ("2010s", True, 10), ("2020s", False, 1), ("2020s", True, 8)],
    # Annex stands where Central does and comes first by name.
    stations.nearest_station_mismatch: [("CENTRAL", 2, 2, 1.0), ("Central", 7, 7, 1.0), ("Harbor", 6, 0, 0.0), ("Hills", 2, 0, 0.0)],
    income.first_zip_results: [
        ("00501", 20924.8), ("90001", None), ("90002", None), ("90003", None), ("90004", None), ("90004", None),
        ("90005", 14040.0), ("90005", 14040.0), ("90005", 14400.0), ("90005", 14400.0),
    ],
    income.zip_join_coverage: [("90004", 1, 2), ("90005", 2, 2), ("90006", 1, 0), ("90099", 0, 1)],
    codes.top_mo_codes_per_precinct: [
        ("CENTRAL", "0416", 1, 1), ("CENTRAL", "1822", 1, 1), ("CENTRAL", "2004", 1, 1), ("Central", "1822", 6, 1),
        ("Central", "0416", 5, 2), ("Central", "2004", 2, 3), ("Harbor", "2004", 3, 1), ("Harbor", "0416", 2, 2),
        ("Harbor", "1822", 2, 2), ("Harbor", "9999", 2, 2), ("Hills", "0400", 3, 1), ("Hills", "3002", 1, 2), (None, "3002", 1, 1),
    ],
    quality.crime_description_variants: [("robbery", 2, 2)],
    quality.precinct_name_variants: [("01", "CENTRAL", 2), ("01", "Central", 8), ("02", "Harbor", 6), ("02", "Harbor ", 1)],
    ingest.ingest_station_table: [
        (1, "Central", "251 E 6TH ST", "1", "-118.25", "34.05"), (2, "Harbor", "2175 JOHN S GIBSON BLVD", "5", "-118.29", "33.75"),
        (3, "Hills", "12760 OSBORNE ST", "19", "-118.41", "34.21"), (4, "Annex", "251 E 6TH ST", "1", "-118.25", "34.05"),
        (5, "Ghost", "NOWHERE", "99", "-118.0", None),
    ],
    ingest.ingest_income_table: [
        ("00501", "Holtsville, NY", "$52,312"), ("90001", "Florence", "---"), ("90002", "Watts", None), ("90003", "South, Central", "$0"),
        ("90004", "Hancock Park", "$40,000"), ("90004", "Hancock Park", "$40,000"), ("90005", "Koreatown", "$35,100"),
        ("90005", "Koreatown", "$36,000"), ("90099", "Nowhere", "$10,000"),
    ],
}


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("worked")))


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_gives_the_worked_answer(spark, tables_dir, report):
    assert normalized(report(spark, tables_dir).collect()) == normalized(EXPECTED[report])


def test_stations_serve_their_nearest_reports(spark, tables_dir):
    served = {r.division: r.report_count for r in stations.station_workload(spark, tables_dir).collect()}
    assert served == {"Annex": 7, "Harbor": 6, "Hills": 5}
    weapons = {(r.division, r.weapon_desc): r.crime_count for r in stations.weapon_types_by_station(spark, tables_dir).collect()}
    assert weapons == {("Annex", "WEAPON 200"): 3, ("Annex", None): 4, ("Harbor", None): 3, ("Hills", None): 4}


def test_open_cases_follow_reopening_and_closing(spark, tables_dir):
    months = {(r.area, str(r.month)[:7]): (r.opened_cases, r.open_cases) for r in cases.open_cases_by_month(spark, tables_dir).collect()}
    assert [months["01", f"2015-0{m}"] for m in range(1, 6)] == [(1, 1), (1, 1), (1, 2), (1, 3), (0, 2)]
    assert months["02", "2015-01"] == (0, 0) and months["03", "2022-05"] == (1, 3)
    assert len(months) == 3 * 89  # January 2015 to May 2022 in every area


def test_cases_without_an_area_are_counted(spark):
    day = "01/05/2020 12:00:00 AM".format
    reports = spark.createDataFrame([(1, day(), None), (2, day(), None), (3, day(), "01")], "dr_no long, date_rptd string, area string")
    changes = spark.createDataFrame([(1, "01/09/2020", "Adult Arrest")], "dr_no long, changed_on string, status_desc string")
    got = {r.area: (r.opened_cases, r.open_cases) for r in cases.open_cases(reports, changes).collect()}
    assert got == {None: (2, 1), "01": (1, 1)}
