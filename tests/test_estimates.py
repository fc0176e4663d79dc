"""Reports whose answer is an estimate or an iteration, checked against brute force.

Approximate quantiles must return values of the set whose rank lies within 1 % of n of
the exact rank; the distinct-code estimate must lie within 5 % of the exact count; the
station refinement must reproduce a plain Python run of the same rounds; and the closure
model must rank held-out cases well on rows where closure clearly depends on the inputs.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from helpers import write_tables
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from caseload.plans import closure_model, codes, income, stations
from caseload.sources import incident_reports, read_table


@pytest.fixture(scope="module", params=["small", "odd", "built"])
def tables_dir(request, small_dir, odd_dir, tmp_path_factory) -> str:
    if request.param == "built":
        return write_tables(str(tmp_path_factory.mktemp("estimates")))
    return {"small": small_dir, "odd": odd_dir}[request.param]


def rank_ok(value, values, q) -> bool:
    """True when ``value`` is in ``values`` at a rank within 0.01 * n of ceil(q * n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distance_quantiles_within_rank_error(spark, tables_dir):
    distances = defaultdict(list)
    for r in stations.nearest_station_per_report(spark, tables_dir).collect():
        distances[r["division"]].append(r["distance_km"])
    got = stations.approx_distance_quantiles_by_station(spark, tables_dir).collect()
    assert {r["division"] for r in got} == set(distances)
    for r in got:
        values = distances[r["division"]]
        assert r["report_count"] == len(values)
        assert rank_ok(r["p50_km"], values, 0.5)
        assert rank_ok(r["p90_km"], values, 0.9)


def test_income_deciles_within_rank_error(spark, tables_dir):
    values = [r["income_per_person"] for r in income.income_per_person(spark, tables_dir).collect()]
    values = [v for v in values if v is not None]
    got = income.approx_income_per_person_quantiles(spark, tables_dir).orderBy("decile").collect()
    if not values:
        assert got == []
        return
    assert [r["decile"] for r in got] == list(range(1, 10))
    for r in got:
        assert rank_ok(r["value"], values, r["decile"] / 10)


def test_distinct_codes_within_five_percent(spark, tables_dir):
    exact = defaultdict(set)
    citations = Counter()
    for r in incident_reports(spark, tables_dir, columns=["area_name", "mocodes"]).collect():
        precinct = None if r["area_name"] is None else r["area_name"].strip(" ")
        for token in (r["mocodes"] or "").split(" "):
            if token:
                exact[precinct].add(token)
                citations[precinct] += 1
    got = codes.approx_distinct_mo_codes_by_precinct(spark, tables_dir).collect()
    assert {r["precinct"] for r in got} == set(exact)
    for r in got:
        n = len(exact[r["precinct"]])
        assert abs(r["distinct_codes"] - n) <= 0.05 * n
        assert r["citations"] == citations[r["precinct"]]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def _refine_by_hand(points, sites, rounds):
    sites = dict(sites)
    counts = {d: 0 for d in sites}
    for _ in range(rounds):
        members = defaultdict(list)
        for lat, lon in points:
            _, best = min((_haversine(lat, lon, s[0], s[1]), d) for d, s in sites.items())
            members[best].append((lat, lon))
        counts = {d: len(members[d]) for d in sites}
        moved = {}
        for d, (s_lat, s_lon) in sites.items():
            if members[d]:
                moved[d] = (sum(p[0] for p in members[d]) / len(members[d]), sum(p[1] for p in members[d]) / len(members[d]))
            else:
                moved[d] = (s_lat, s_lon)
        changed = moved != sites
        sites = moved
        if not changed:
            break
    return sites, counts


def test_refinement_matches_a_plain_run(spark, tables_dir):
    reports = incident_reports(spark, tables_dir, columns=stations._READ)
    codes_df = stations.weapon_codes(read_table(spark, tables_dir, "mo_code_lines"))
    points = [(r["lat"], r["lon"]) for r in stations.located_reports(stations.weapon_reports(reports, codes_df)).collect()]
    site_rows = read_table(spark, tables_dir, "police_stations").collect()
    sites = {}
    for r in site_rows:
        try:
            sites[r["division"]] = (float(r["y"].strip(" ")), float(r["x"].strip(" ")))
        except (AttributeError, ValueError):
            continue
    rounds = 3
    want_sites, want_counts = _refine_by_hand(points, sites, rounds)
    got = stations.station_catchment_refinement(spark, tables_dir, rounds=rounds).collect()
    assert {r["division"] for r in got} == set(want_sites)
    for r in got:
        lat, lon = want_sites[r["division"]]
        assert r["lat"] == pytest.approx(lat, abs=1e-9)
        assert r["lon"] == pytest.approx(lon, abs=1e-9)
        assert r["reports"] == want_counts[r["division"]]


def test_refinement_stops_when_nothing_moves(spark):
    points = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "lat double, lon double")
    sites = spark.createDataFrame([("A", 1.0, 1.0), ("B", 5.0, 5.0)], "division string, lat double, lon double")
    got = {r["division"]: tuple(r)[1:] for r in stations.refine_sites(points, sites, rounds=50).collect()}
    assert got == {"A": (1.0, 1.0, 2), "B": (5.0, 5.0, 0)}


def _made_up_reports(n=3000, seed=7):
    """Made-up reports: precinct North closes 90 % of cases, South 10 %; other inputs are noise."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        north = rng.random() < 0.5
        closed = rng.random() < (0.9 if north else 0.1)
        out.append((
            i, "North" if north else "South", str(rng.choice([230, 330, 440])), None, str(rng.randint(1, 90)),
            rng.choice("MF"), rng.choice("HWB"), f"{rng.randint(0, 2359):d}", "01/05/2020 12:00:00 AM",
            "01/07/2020 12:00:00 AM", "Adult Arrest" if closed else rng.choice(["UNK", "Invest Cont"]), "2010s",
        ))
    return out


def test_closure_model_learns_a_clear_signal(spark, monkeypatch):
    schema = (
        "dr_no bigint, area_name string, crm_cd string, weapon_used_cd string, vict_age string, vict_sex string, "
        "vict_descent string, time_occ string, date_occ string, date_rptd string, status_desc string, source string"
    )
    reports = spark.createDataFrame(_made_up_reports(), schema)
    learned = []
    build = closure_model.closure_model_spec

    class Watched:
        """The real model, which notes what it learned from and refuses to score any of it."""

        def fit(self, rows):
            self.model, self.seen = build().fit(rows), {r[0] for r in rows.select("dr_no").collect()}
            learned.append(len(self.seen))
            return self

        def transform(self, rows):
            assert self.seen.isdisjoint(r[0] for r in rows.select("dr_no").collect())
            return self.model.transform(rows)

    monkeypatch.setattr(closure_model, "closure_model_spec", Watched)
    scores = closure_model.closure_scores(closure_model.closure_features(reports), settled_days=0)
    assert sum(learned) == 3000
    assert BinaryClassificationEvaluator(rawPredictionCol="closure_probability").evaluate(scores) > 0.85
    scored = scores.where("is_open")
    means = {r["precinct"]: r["p"] for r in scored.groupBy("precinct").agg(F.avg("closure_probability").alias("p")).collect()}
    assert means["North"] > 0.7 > 0.3 > means["South"]
    open_cases = reports.where(F.col("status_desc") != "Adult Arrest").count()
    assert scored.count() == open_cases
