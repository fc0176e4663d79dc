"""Hand-checked answers on the hand-built tables, and the laws the reports promise.

The expected values below were worked out by hand from the rows in ``helpers.py``.
"""

from __future__ import annotations

import math

import pytest
from helpers import STATIONS, normalized, write_tables
from pyspark.sql import functions as F

from caseload.functions import event_timestamp
from caseload.plans import codes, income, ingest, precincts, quality, stations, trends, victims
from caseload.sources import read_table


@pytest.fixture(scope="module")
def built(tmp_path_factory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("edges")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_victim_age_groups_missing_counts_as_elders(spark, built):
    got = rows(victims.victim_age_groups(spark, built))
    assert got == [("Adults", 7), ("Elders", 5), ("Kids", 4), ("Young Adults", 1)]


def test_victim_age_groups_udf_splits_unknown(spark, built):
    got = rows(victims.victim_age_groups_udf(spark, built))
    assert got == [("Adults", 7), ("Kids", 4), ("Unknown", 4), ("Elders", 1), ("Young Adults", 1)]


def test_victim_age_groups_known_drops_missing(spark, built):
    got = rows(victims.victim_age_groups_known(spark, built))
    assert got == [("Adults", 7), ("Kids", 4), ("Elders", 1), ("Young Adults", 1)]


def test_age_group_laws(spark, built):
    elders = dict(rows(victims.victim_age_groups(spark, built)))
    udf = dict(rows(victims.victim_age_groups_udf(spark, built)))
    known = dict(rows(victims.victim_age_groups_known(spark, built)))
    assert elders["Elders"] == udf["Elders"] + udf["Unknown"]
    assert known == {k: v for k, v in udf.items() if k != "Unknown"}
    by_year = rows(victims.victim_age_groups_by_year(spark, built))
    summed: dict[str, int] = {}
    for _, group, n in by_year:
        summed[group] = summed.get(group, 0) + n
    assert summed == udf


def test_top_precincts_keeps_null_groups_and_orders_null_year_first(spark, built):
    got = [(y, p, round(r, 6), k) for y, p, r, k in rows(precincts.top_precincts(spark, built))]
    assert got == [
        (None, None, 100.0, 1),
        (None, "Harbor", round(400 / 6, 6), 2),
        (2015, "Central", 80.0, 1),
        (2015, "CENTRAL", 50.0, 2),
        (2016, "Hills", 50.0, 1),
        (2018, "Harbor", 100.0, 1),
        (2021, "Central", round(100 / 3, 6), 1),
        (2022, "Hills", 0.0, 1),
    ]


def test_top_precincts_sql_equals_dataframe_version(spark, built):
    assert rows(precincts.top_precincts_sql(spark, built)) == rows(precincts.top_precincts(spark, built))


def test_top_precincts_exact_cuts_ties_by_name(spark, built):
    got = [(y, p, round(r, 6), k) for y, p, r, k in rows(precincts.top_precincts_exact(spark, built))]
    assert got == [
        (2015, "Central", 80.0, 1),
        (2015, "CENTRAL", 50.0, 2),
        (2016, "Harbor", 50.0, 1),
        (2016, "Hills", 50.0, 2),
        (2018, "Harbor", 100.0, 1),
        (2019, "Harbor", 0.0, 1),
        (2021, "Central", round(100 / 3, 6), 1),
        (2022, "Hills", 0.0, 1),
    ]


def test_closure_totals_do_not_depend_on_the_split(spark, built):
    both = precincts.closure_totals(read_table(spark, built, "incidents_2010s").unionByName(
        read_table(spark, built, "incidents_2020s")
    ))
    moved = precincts.closure_totals(read_table(spark, built, "incidents_2020s").unionByName(
        read_table(spark, built, "incidents_2010s")
    ).repartition(3))
    assert normalized(both.collect()) == normalized(moved.collect())
    assert sum(r["total_cases"] for r in both.collect()) == 21


def test_ranking_filtered_gives_top_precincts(spark, built):
    ranking = precincts.precinct_closure_ranking(spark, built).where("rank <= 3")
    assert normalized(ranking.collect()) == normalized(precincts.top_precincts(spark, built).collect())


def test_report_year_strict_and_lenient(spark, built):
    years = {r["dr_no"]: (r["strict_year"], r["lenient_year"]) for r in precincts.report_year(spark, built).collect()}
    assert years[1001] == (2015, 2015)
    assert years[1007] == (None, 2016)  # first token of '3/4/2016 garbage'
    assert years[1006] == (None, None)  # 02/30 does not exist
    assert years[1008] == (None, None)
    assert years[2004] == (None, 2019)  # a bare date


def test_weapon_code_list_whole_words_only(spark, built):
    got = sorted(r[0] for r in stations.weapon_code_list(spark, built).collect())
    assert got == ["0416", "2004", "3002", "7000"]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def _brute_nearest(lat, lon):
    sites = [(float(y), float(x), d) for _, d, _, _, x, y in STATIONS if x is not None and y is not None]
    return min((_haversine(lat, lon, s_lat, s_lon), d) for s_lat, s_lon, d in sites)


def test_nearest_station_matches_brute_force_and_breaks_ties_by_name(spark, built):
    raw = {}
    for t in ("incidents_2010s", "incidents_2020s"):
        for r in read_table(spark, built, t).collect():
            raw.setdefault(r["dr_no"], (r["lat"], r["lon"]))
    got = stations.nearest_station_per_report(spark, built).collect()
    for r in got:
        lat, lon = (float(v) for v in raw[r["dr_no"]])
        distance, division = _brute_nearest(lat, lon)
        assert r["division"] == division
        assert r["distance_km"] == pytest.approx(distance, abs=1e-9)
    divisions = {r["dr_no"]: r["division"] for r in got}
    assert divisions[1001] == "Annex"  # Central shares the position; the smaller name wins
    assert "Ghost" not in divisions.values()
    assert 1003 not in divisions and 1006 not in divisions  # (0, 0) and a missing latitude
    assert 1002 in divisions  # a single zero coordinate is kept


def test_weapon_crimes_by_station_counts(spark, built):
    got = {d: n for d, n, _ in rows(stations.weapon_crimes_by_station(spark, built))}
    # Report 1002 (both versions) lies at longitude 0, half a world away; Hills is nearest.
    assert got["Annex"] == 7 and got["Harbor"] == 3 and got["Hills"] == 4
    assert sum(got.values()) == 14
    by_year = rows(stations.weapon_crimes_by_station_year(spark, built))
    totals: dict[str, int] = {}
    for d, _, n, _ in by_year:
        totals[d] = totals.get(d, 0) + n
    assert totals == got


def test_station_pairs_are_symmetric_and_zero_on_shared_positions(spark, built):
    pairs = {(a, b): d for a, b, d in rows(stations.station_pair_distances(spark, built))}
    assert len(pairs) == 16  # four located stations, ordered pairs, self-pairs included
    for (a, b), d in pairs.items():
        assert d == pytest.approx(pairs[(b, a)], abs=1e-9)
    assert pairs[("Central", "Annex")] == 0.0 and pairs[("Hills", "Hills")] == 0.0


def test_income_per_person_multiplies_repeats_and_nulls_bad_values(spark, built):
    got = normalized(income.income_per_person(spark, built).collect())
    assert got == normalized([
        ("00501", 52312 / 2.5),
        ("90001", None),  # income '---'
        ("90002", None),  # no income, size 'n/a'
        ("90003", None),  # size 0
        ("90004", None),  # size missing (two income rows)
        ("90004", None),
        ("90005", 35100 / 2.5),  # two census rows times two income rows
        ("90005", 35100 / 2.5),
        ("90005", 36000 / 2.5),
        ("90005", 36000 / 2.5),
    ])


def test_income_per_person_csv_equals_table_route(spark, built):
    assert normalized(income.income_per_person_csv(spark, built).collect()) == normalized(
        income.income_per_person(spark, built).collect()
    )


def test_valid_route_is_the_table_route_without_nulls(spark, built):
    full = [r for r in normalized(income.income_per_person(spark, built).collect())]
    valid = normalized(income.income_per_person_valid(spark, built).collect())
    # 90003 parses (income 0, size 0), so it stays with a null ratio.
    assert valid == [r for r in full if r[1] is not None or r[0] == "90003"]


def test_top_income_zips_keep_ties_at_the_cut(spark, built):
    got = rows(income.top_income_per_person_zips(spark, built).orderBy("rank", "zip_code"))
    assert [(z, k) for z, _, k in got[:1]] == [("00501", 1)]
    assert [k for _, _, k in got] == [1, 2, 2, 4, 4]


def test_census_fields_by_position_drops_every_header(spark, built):
    got = rows(income.census_fields_by_position(spark, built))
    assert ("Zip Code", "Average Household Size") not in got
    assert len(got) == 8
    assert ("90004", None) in got  # an empty field is null


def test_mo_codes_tokens_positions_and_unknown_codes(spark, built):
    got = rows(codes.report_mo_codes(spark, built).where("dr_no = 1002"))
    assert sorted(got) == sorted([(1002, 1, "0416"), (1002, 2, "1822"), (1002, 1, "0416"), (1002, 2, "1822")])
    unknown = dict(rows(codes.unknown_mo_codes(spark, built)))
    assert unknown == {"9999": 2, "9998": 1}


def test_mo_code_frequency_counts_repeats_once_per_report(spark, built):
    freq = {r["mo_code"]: (r["citations"], r["reports"], r["known"]) for r in codes.mo_code_frequency(spark, built).collect()}
    assert freq["0416"] == (8, 7, True)  # 1006 cites it twice
    assert freq["9999"] == (2, 2, False)


def test_quality_summary_lists_every_check(spark, built):
    got = {(s, c): n for s, c, n in rows(quality.incident_quality_summary(spark, built))}
    assert len(got) == 16
    assert got[("2010s", "repeated_row")] == 2
    assert got[("2020s", "repeated_row")] == 1
    assert got[("2010s", "age_zero_or_negative")] == 2
    assert got[("2010s", "unlocated")] == 2
    assert got[("2010s", "area_name_null")] == 1


def test_revised_reports_flags_changed_fields(spark, built):
    got = {r["dr_no"]: tuple(r)[1:] for r in quality.revised_reports(spark, built).collect()}
    assert got == {
        1002: (1, 1, True, True, False),
        1005: (1, 2, True, False, False),
    }


def test_dedupe_writes_distinct_rows_and_reports_copies(spark, built, tmp_path):
    report = rows(quality.dedupe_tables(spark, built, str(tmp_path)))
    assert sorted(report) == [("2010s", 1001, 3), ("2020s", 2002, 2)]
    for table, original in (("incidents_2010s", 12), ("incidents_2020s", 9)):
        written = read_table(spark, str(tmp_path), table)
        assert written.columns == read_table(spark, built, table).columns
        copies = sum(c - 1 for s, _, c in report if table.endswith(s))
        assert written.count() == original - copies == written.distinct().count()


def test_upsert_takes_the_later_file_and_the_latest_filing(spark, built):
    current = {r["dr_no"]: r for r in ingest.upsert_incident_reports(spark, built).collect()}
    assert len(current) == 15
    assert current[1002]["source"] == "2020s" and current[1002]["status_desc"] == "Adult Arrest"
    assert current[1005]["status_desc"] == "Juv Other"  # filed 05/12 beats 05/10
    assert current[1001]["source"] == "2010s"


def test_upsert_orders_unreadable_filing_times_by_their_text(spark):
    row = dict.fromkeys(ingest.CURRENT_COLUMNS, "x") | {"dr_no": 7, "source": "2020s"}
    rows = [row | {"date_rptd": d, "status_desc": s} for d, s in [("soon", "a"), ("later", "b"), (None, "c")]]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "dr_no long, " + ", ".join(f"{c} string" for c in ingest.CURRENT_COLUMNS[1:])).coalesce(1)
        assert [r.status_desc for r in ingest.merge_reports(table.limit(0), table).collect()] == ["a"]


def test_upsert_paths_agree(spark, built):
    early = read_table(spark, built, "incidents_2010s").withColumn("source", F.lit("2010s"))
    late = read_table(spark, built, "incidents_2020s").withColumn("source", F.lit("2020s"))
    first = ingest.merge_reports(early.limit(0), early)
    by_keys = ingest.merge_reports(first, late)
    grouped = ingest.merge_reports(first, late, max_broadcast_rows=0)
    assert normalized(by_keys.collect()) == normalized(grouped.collect())
    assert by_keys.count() == 15


def test_upsert_is_idempotent(spark, built):
    once = ingest.upsert_incident_reports(spark, built)
    late = read_table(spark, built, "incidents_2020s").withColumn("source", F.lit("2020s"))
    again = ingest.merge_reports(once, late)
    assert normalized(again.collect()) == normalized(once.collect())


def test_clean_reports_quarantines_rows_with_a_reason(spark, built, tmp_path):
    from caseload.sources import stack

    raw = stack([
        read_table(spark, built, "incidents_2010s").withColumn("source", F.lit("2010s")),
        read_table(spark, built, "incidents_2020s").withColumn("source", F.lit("2020s")),
    ])
    kept, quarantined = ingest.clean_reports(raw, str(tmp_path))
    assert kept.count() + quarantined.count() == 21
    reasons = {r["dr_no"]: r["reason"] for r in quarantined.collect()}
    assert reasons[1006] == "date_occ does not parse"
    assert reasons[1008] == "date_occ does not parse; area_name is missing"
    assert dict(kept.dtypes)["occurred"] == "timestamp_ntz"


def test_run_all_reports_writes_whole_results(spark, built, tmp_path):
    counts = dict(rows(ingest.run_reports(spark, built, str(tmp_path))))
    assert counts == {
        "victim_age_groups": victims.victim_age_groups(spark, built).count(),
        "top_precincts": precincts.top_precincts(spark, built).count(),
        "income_per_person": income.income_per_person(spark, built).count(),
        "weapon_crimes_by_station": stations.weapon_crimes_by_station(spark, built).count(),
    }


def test_monthly_counts_and_profiles_cover_every_row(spark, built):
    monthly = rows(trends.monthly_report_counts(spark, built))
    assert sum(r[3] for r in monthly) == 21
    assert (2015, 1, "Central", 3, 3) in monthly  # three copies of report 1001
    profile = rows(trends.victim_profile_by_offence(spark, built))
    assert sum(r[3] for r in profile) == 21


def test_repeat_locations_normalise_addresses(spark, built):
    got = rows(trends.repeat_locations(spark, built))
    assert {r[1] for r in got} == {"100 MAIN ST"}
    assert all(r[3] == 1 for r in got)


def test_command_line_writes_whole_reports(spark, built, tmp_path, capsys):
    from caseload.__main__ import main

    assert main(["--tables", built, "--out", str(tmp_path), "top_precincts", "repeat_locations"]) == 0
    written = spark.read.parquet(str(tmp_path / "top_precincts.parquet"))
    assert written.count() == precincts.top_precincts(spark, built).count()
    assert "repeat_locations" in capsys.readouterr().out


def test_repeats_are_told_from_shifted_and_missing_values(spark):
    """Made-up rows: only the last two are copies; the others differ in where their text stands."""
    columns = ["date_occ", "vict_age", "area_name", "status_desc", "mocodes", "lat", "lon"]
    made = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("1:a", "b"), ("b", "b"), ("b", "b")]
    df = spark.createDataFrame([("s", x, y, *[None] * 5) for x, y in made], ", ".join(f"{c} string" for c in ["source", *columns]))
    counts = {r["check"]: r["rows"] for r in quality.defect_counts(df).collect()}
    assert counts["repeated_row"] == 1
    assert counts["age_missing"] == counts["mocodes_null"] == counts["unlocated"] == 7


def test_calendar_times_do_not_follow_the_session_zone(spark):
    """02:30 on 10 March 2019 does not exist in Los Angeles, but a report may say so."""
    df = spark.createDataFrame([("03/10/2019 02:30:00 AM",), ("12/31/2019 12:00:05 PM",), ("02/30/2019 01:00:00 AM",), ("01/02/2019 12:00:00 AM",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = [r[0] for r in df.select(event_timestamp("t").cast("string")).collect()]
            assert got == ["2019-03-10 02:30:00", "2019-12-31 12:00:05", None, "2019-01-02 00:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_period_file_may_lack_a_column(spark, built, tmp_path):
    for table in ("incidents_2010s", "incidents_2020s"):
        df = read_table(spark, built, table)
        (df.drop("weapon_desc") if table.endswith("2010s") else df).write.parquet(f"{tmp_path}/{table}.parquet")
    counted = {r["weapon_desc"]: r["reports"] for r in precincts.weapon_type_counts(spark, str(tmp_path)).collect() if r["source"] == "2010s"}
    assert counted == {None: 12}


def test_command_line_lists_reports_and_rejects_unknown_names(capsys):
    from caseload.__main__ import REPORTS, main

    assert main(["--tables", "unused", "--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(REPORTS)
    with pytest.raises(SystemExit):
        main(["--tables", "unused", "--out", "unused", "no_such_report"])
