"""Linked reports against a comparison of all pairs, weekly alerts and forecasts, and file-by-file totals.

All reports here are made up by the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from helpers import normalized

from caseload.functions.geo import EARTH_RADIUS_KM
from caseload.plans import ingest, series, totals, weekly


def _km(a, b) -> float:
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _series_by_pairs(rows, max_days, max_km):
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if a[1] == b[1] and abs((a[2] - b[2]).days) <= max_days and _km(a[3:], b[3:]) <= max_km:
                x, y = sorted((find(a[0]), find(b[0])))
                root[y] = x
    groups: dict[int, list[int]] = {}
    for number in root:
        groups.setdefault(find(number), []).append(number)
    return [(n, first, len(g)) for first, g in groups.items() if len(g) > 1 for n in g]


@pytest.mark.parametrize(("south", "west", "max_days", "max_km"), [(34.0, -118.3, 7, 0.5), (-0.02, 179.98, 2, 1.0), (89.97, -180.0, 0, 0.8)])
def test_series_equal_a_comparison_of_all_pairs(spark, south, west, max_days, max_km):
    rng = random.Random(5)
    rows = []
    for _ in range(500):
        day = dt.date(2020, 2, 1) + dt.timedelta(days=rng.randrange(60))
        lon = west + rng.randrange(400) / 10_000
        lon = lon - 360 if lon > 180 else lon  # places on both sides of the date line
        rows.append((rng.randrange(430), rng.choice(["230", "310"]), day, round(south + rng.randrange(300) / 10_000, 4), round(lon, 4)))
    text = [(n, f" {c} ", d.strftime("%m/%d/%Y"), str(la), f"{lo} ") for n, c, d, la, lo in rows]
    odd = [(900, None, "02/01/2020", "34", "1"), (901, "230", None, "34", "1"), (902, "230", "02/01/2020", "0", "0"), (903, "230", "02/01/2020", "NaN", "1")]
    df = spark.createDataFrame(text + text[:50] + odd, "dr_no long, crm_cd string, date_occ string, lat string, lon string")
    got = series.link_series(df, max_days, max_km).collect()
    want = _series_by_pairs(rows, max_days, max_km)
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_crowded_places_leave_few_links(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(n, "230", f"03/{rng.randrange(1, 29):02}/2020", f"{34 + rng.randrange(200) / 10_000}", f"{-118 - rng.randrange(200) / 10_000}") for n in range(2000)]
    links = []
    joined = series.connected_components
    monkeypatch.setattr(series, "connected_components", lambda edges: links.append(edges.count()) or joined(edges))
    got = series.link_series(spark.createDataFrame(rows, "dr_no long, crm_cd string, date_occ string, lat string, lon string"))
    assert got.filter("series_id = 0 and series_size = 2000").count() == 2000
    assert links[0] < 2000


def test_places_are_copied_to_few_blocks(spark):
    rng = random.Random(8)
    rows = [(rng.uniform(33.7, 34.3), rng.uniform(-118.6, -118.1), rng.randrange(5000)) for _ in range(4000)]
    places = spark.createDataFrame(rows, "lat double, lon double, day int")
    assert 4000 <= series._with_blocks(places, 0.0045, 7).count() < 2.2 * 4000


def _weekly(spark, counts):
    return spark.createDataFrame([(a, 2000 + w, n) for a, ns in counts.items() for w, n in enumerate(ns) if n], "area string, week int, incidents long")


def test_a_spike_stands_out_from_its_year(spark):
    steady = [4, 6] * 30
    got = weekly.spikes(_weekly(spark, {"01": [*steady, 9, 5], "02": [0] * 60 + [1], "03": [50] + [5] * 51 + [5, 5]})).collect()
    assert [(r.area, r.incidents, r.baseline_mean) for r in sorted(got)] == [("01", 9, 5.0), ("02", 1, 0.0)]
    assert got[0].week_start.weekday() == 0
    assert sorted(got)[0].baseline_stddev == pytest.approx(math.sqrt(52 / 51))


def test_forecast_follows_level_and_season(spark):
    wave = [100 + 40 * math.sin(2 * math.pi * w / 52) for w in range(52 * 5 + 13)]
    counts = {"01": [round(x) for x in wave], "02": [round(x / 4) for x in wave]}
    known = {a: ns[: 52 * 5] + [1] for a, ns in counts.items()}  # the last week has only begun
    got = weekly.forecast(_weekly(spark, known)).collect()
    assert len(got) == 26
    start = min(r.week_start for r in got)
    for r in got:
        truth = counts[r.area][52 * 5 + (r.week_start - start).days // 7]
        assert r.expected_incidents == pytest.approx(truth, rel=0.06) and r.low <= truth <= r.high
    assert weekly.forecast(_weekly(spark, {"01": []})).collect() == []


def test_a_file_delivered_again_replaces_only_its_own_totals(spark, tmp_path):
    schema = "date_occ string, area_name string, status_desc string, crm_cd_desc string"
    early = spark.createDataFrame([("01/05/2019 12:00:00 AM", " A ", "UNK", "Aggravated Assault"), (None, None, "", None)], schema)
    late = spark.createDataFrame([("01/06/2019 12:00:00 AM", "A", "Adult Arrest", "robbery")] * 2, schema)
    store = str(tmp_path / "totals")
    both = [(2019, "A", 3, 2, 1), (None, None, 1, 1, 0)]
    for file, reports, want in [
        ("early", early, [(2019, "A", 1, 0, 1), (None, None, 1, 1, 0)]),
        ("late", late.limit(1), [(2019, "A", 2, 1, 1), (None, None, 1, 1, 0)]),
        ("late", late, both),
        ("late", late, both),
        ("early", early.limit(0), [(2019, "A", 2, 2, 0)]),
    ]:
        totals.deliver(reports, file, store)
        assert normalized(totals.stored_totals(spark, store).collect()) == normalized(want)


def test_files_keep_their_text_and_are_profiled(spark, tmp_path):
    value = ' 007 "a", b\\ \t\n c '
    spark.createDataFrame([(value, ""), ("x", None), ("x", "y")], " k string, v string").write.option("header", True).option(
        "escape", '"'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "t.csv"))
    (tmp_path / "codes.txt").write_text("Code Text\n12  a b\n\n34\n 5 c\n")
    stored = ingest.convert_files(spark, {"t": str(tmp_path / "t.csv")}, {"codes": str(tmp_path / "codes.txt")}, str(tmp_path / "out"))
    t, codes = spark.read.parquet(stored["t"]), spark.read.parquet(stored["codes"])
    assert value.strip(" ") in [r.k for r in t.collect()]
    assert normalized(codes.collect()) == normalized([("Code", "Text"), ("12", "a b"), ("", None), ("34", None), ("", "5 c")])
    assert normalized(ingest.profile_columns(t, "t").collect()) == normalized([("t", "k", 3, 3, 2), ("t", "v", 3, 1, 1)])
    assert normalized(ingest.profile_columns(t.limit(0), "t").collect()) == normalized([("t", "k", 0, 0, 0), ("t", "v", 0, 0, 0)])


def test_period_files_may_lack_any_column_but_the_number(spark, tmp_path):
    spark.createDataFrame([(" 01 ", 1)], "area string, dr_no long").write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([(2, "", "GUN")], "dr_no long, lat string, weapon_desc string").write.parquet(str(tmp_path / "b"))
    path = ingest.ingest_period_files(spark, {"a": str(tmp_path / "a"), "b": str(tmp_path / "b")}, str(tmp_path / "out"))
    rows = spark.read.parquet(path).select("source", "dr_no", "area", "lat", "weapon_desc").collect()
    assert normalized(rows) == normalized([("a", 1, "01", None, None), ("b", 2, None, "", "GUN")])
    spark.createDataFrame([("01",)], "area string").write.parquet(str(tmp_path / "c"))
    with pytest.raises(ValueError, match="dr_no"):
        ingest.ingest_period_files(spark, {"c": str(tmp_path / "c")}, str(tmp_path / "out"))


def test_a_task_reads_few_csv_files_whatever_the_session_allows(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for i in range(6):
        (tmp_path / f"in/{i}.csv").write_text("a,b\n" + f'{i},"x\ny"\n' * 200)
    allowed = {"spark.sql.files.maxPartitionBytes": "1g", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in allowed}
    monkeypatch.setattr(ingest, "TASK_BYTES", "1k", raising=False)
    try:
        for k, v in allowed.items():
            spark.conf.set(k, v)
        stored = ingest.convert_files(spark, {"t": str(tmp_path / "in")}, {}, str(tmp_path / "out"))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert spark.read.parquet(stored["t"]).count() == 1200
    assert len(spark.read.parquet(stored["t"]).inputFiles()) == 6
