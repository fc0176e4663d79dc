"""Operators for lists per group, nearest sites and states over time, against plain searches.

All rows here are made up by the tests.
"""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from helpers import normalized
from pyspark.sql import functions as F

from caseload.functions.geo import EARTH_RADIUS_KM
from caseload.operators import flatten_lists, latest_before, nearest_in_group, next_in_group, site_index, sorted_lists, top_k
from caseload.plans import codes, estimates, series


def test_sorted_lists_hold_the_first_rows_of_each_group(spark):
    rng = random.Random(1)
    # One group has a third of all rows; keys, values and order columns may be null, and rows repeat.
    rows = [(rng.choice(["hot", "hot", None, "a", "b", "c"]), rng.choice([None, *range(30)]), rng.randrange(99)) for _ in range(3000)]
    rows += [("lone", None, None)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    lists = sorted_lists(df, ["k"], order, 5, ["v", "id"])
    flat = flatten_lists(lists, ["k"]).select("k", "v", "id", "place")
    assert normalized(flat.collect()) == normalized(top_k(df, ["k"], order, 5, ties=False, rank_name="place").collect())
    sizes = {r.k: len(r.entries) for r in lists.collect()}
    assert sizes == {"hot": 5, None: 5, "a": 5, "b": 5, "c": 5, "lone": 1}
    assert sorted_lists(df.limit(0), ["k"], order, 5, ["v"]).count() == 0


def _least_km(places, sites):
    lat, lon = np.radians(places[:, :1]), np.radians(places[:, 1:])
    s_lat, s_lon = np.radians(sites[:, 0]), np.radians(sites[:, 1])
    h = np.sin((s_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(s_lat) * np.sin((s_lon - lon) / 2) ** 2
    return (2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(h)))).min(axis=1)


@pytest.mark.parametrize("cell_sites", [2, 64])
def test_nearest_sites_equal_a_plain_search_everywhere_on_the_globe(spark, cell_sites):
    rng = np.random.default_rng(3)

    def around(lat, lon, n, spread):
        lats = np.clip(lat + rng.normal(0, spread, n), -90, 90)
        return np.column_stack((lats, (lon + rng.normal(0, spread, n) + 180) % 360 - 180))

    sites = np.vstack((around(34, -118, 2000, 0.1), around(0, 180, 300, 0.5), around(90, 0, 300, 0.2), around(-90, 9, 5, 0.1)))
    places = np.vstack((around(34, -118, 100, 0.2), around(0, -180, 100, 1), around(89.9, 170, 60, 0.1), around(10, 10, 40, 60),
                        [[90, 0], [-90, 0], [0, 180], [0, -180]]))
    group = np.arange(len(sites)) % 2
    table = spark.createDataFrame(pd.DataFrame({"lat": sites[:, 0], "lon": sites[:, 1], "key": np.arange(len(sites)), "kind": group}))
    asked = spark.createDataFrame(pd.DataFrame({"lat": places[:, 0], "lon": places[:, 1], "kind": 1}))
    got = {(r.lat, r.lon): r for r in nearest_in_group(asked, table, ["kind"], cell_sites).collect()}
    assert len(got) == len({tuple(p) for p in places})
    assert all(group[r.key] == 1 for r in got.values())
    assert [got[tuple(p)].distance_km for p in places] == pytest.approx(list(_least_km(places, sites[group == 1])), abs=1e-9)


def test_most_places_find_their_site_in_the_cells_around_them(spark):
    rng = np.random.default_rng(5)
    sites, places = (spark.createDataFrame(pd.DataFrame({"lat": rng.uniform(34, 34.3, n), "lon": rng.uniform(-118.3, -118, n)})) for n in (3000, 300))
    sites, places = site_index._on_globe(sites.withColumn("key", F.monotonically_increasing_id())), site_index._on_globe(places)
    close, left = site_index._close_by(places, sites, [], 6, 16)
    assert (close.count() + left.count(), left.count() < 30) == (300, True)
    close, left = site_index._close_by(places, sites, [], 6, 0)  # every cell with a site counts as crowded
    assert (close.count(), left.count()) == (0, 300)


def test_nearest_sites_with_ties_copies_and_missing_values(spark):
    sites = spark.createDataFrame([(9, 1.0, 1.0), (4, 1.0, 1.0), (1, None, 1.0), (0, float("nan"), 1.0)] * 50, "key int, lat double, lon double")
    places = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (None, 2.0), (3.0, 1.0)], "lat double, lon double")
    got = {(r.lat, r.lon): (r.key, round(r.distance_km, 3)) for r in nearest_in_group(places, sites).collect()}
    assert got == {(1.0, 1.0): (4, 0.0), (3.0, 1.0): (4, 222.39)}
    assert nearest_in_group(places, sites.limit(0)).count() == 0
    assert nearest_in_group(places.limit(0), sites).count() == 0


START = dt.datetime(2020, 1, 1)


def test_latest_change_equals_a_plain_search(spark):
    rng = random.Random(4)

    def moment():
        return START + dt.timedelta(hours=rng.randrange(24 * 400))

    changes = [(rng.choice([1, 1, 1, 2, 3]), moment(), rng.random() < 0.5) for _ in range(300)]
    changes += changes[:50] + [(None, START, True), (2, None, True), (2, START, None)]
    asked = [(i, rng.choice([1, 1, 2, 3, 4, None]), rng.choice([None, moment(), moment(), changes[i % 300][1]])) for i in range(300)]
    rows = spark.createDataFrame(asked, "id int, k int, at timestamp_ntz")
    table = spark.createDataFrame(changes, "k int, changed timestamp_ntz, value boolean")
    got = {r.id: r.latest and tuple(r.latest) for r in latest_before(rows, table, ["k"], "at", "changed", F.col("value")).collect()}
    known = sorted((k, at, v) for k, at, v in changes if None not in (k, at, v))
    want = {i: max(((c, v) for key, c, v in known if key == k and at and c <= at), default=None) for i, k, at in asked}
    assert got == want


def test_next_in_group_equals_a_sorted_list(spark):
    rng = random.Random(6)
    rows = [(rng.choice("aaab"), START + dt.timedelta(days=rng.randrange(200)), i) for i in range(200)]
    got = {r.id: r.next and r.next.id for r in next_in_group(spark.createDataFrame(rows, "k string, at timestamp_ntz, id int"), "k", ["at", "id"]).collect()}
    order = sorted(rows)
    want = {a[2]: b[2] if b[0] == a[0] else None for a, b in zip(order, [*order[1:], ("", None, None)])}
    assert got == want


def test_status_when_the_next_report_of_a_series_came_in(spark):
    text = "{} 12:00:00 AM".format
    linked = spark.createDataFrame([(n, 1, 5) for n in (1, 2, 3, 4, 5)], "dr_no long, series_id long, series_size long")
    filed = [(1, text("01/01/2020")), (1, text("03/01/2020")), (2, "01/10/2020"), (3, text("01/10/2020")), (4, text("02/01/2021")), (5, "unknown")]
    changes = [
        (1, text("12/01/2019"), "Adult Arrest"), (1, text("01/10/2020"), "Invest Cont"), (1, text("01/10/2020"), " Juv Other "),  # closed wins
        (2, text("01/11/2020"), "Adult Arrest"),  # after the next report
        (3, text("01/20/2020"), "Adult Arrest"), (3, text("05/01/2020"), "UNK"), (3, text("06/01/2020"), None),  # opened again
    ]
    got = series.status_at_next_report(
        linked, spark.createDataFrame(filed * 2, "dr_no long, date_rptd string"),
        spark.createDataFrame(changes * 2, "dr_no long, changed_on string, status_desc string"),
    )
    assert normalized(got.collect()) == [(1, 1, 2, 9, True), (2, 1, 3, 0, False), (3, 1, 4, 388, False)]


def test_code_combinations_equal_a_plain_count(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefg", k=rng.randrange(6)))) for i in range(120)]
    rows += rows[:30] + [(3, "g  a "), (500, None), (501, "")]
    cited: dict[int, set] = {}
    for number, text in rows:
        cited.setdefault(number, set()).update((text or "").split())
    lists = [sorted(c) for c in cited.values() if c]
    counts = Counter(" ".join(part) for c in lists for size in range(2, len(c) + 1) for part in combinations(c, size))
    table = spark.createDataFrame(rows, "dr_no long, mocodes string")
    for share in (0.00005, 0.1, 10 / len(lists)):
        want = [(k, n, n / len(lists)) for k, n in counts.items() if n >= 2 and n / len(lists) >= share]
        assert normalized(codes.frequent_combinations(table, share).collect()) == normalized(want)
    assert codes.frequent_combinations(table.filter("dr_no >= 500")).count() == 0


def test_stored_estimates_stay_close_to_exact_values(spark, tmp_path):
    rng = random.Random(9)
    station = spark.createDataFrame([("Central", "0", "0")], "division string, y string, x string")

    def report(area, n):
        return (f" {area} ", f"{rng.randrange(n)}  main st", "0.0", f"{rng.random() + 0.001:.4f}")

    def table(rows):
        return spark.createDataFrame(rows, "area string, location string, lat string, lon string")

    early, late = [report("01", 3000) for _ in range(9000)], [report("01", 5000) for _ in range(4000)] + [("02", None, "0", "0")]
    store = str(tmp_path / "estimates")
    for rows, file in ((early, "early"), (late[:99], "late"), (late, "late"), (early, "early")):
        estimates.deliver(table(rows), station, file, store)
    got = {r.area: r for r in estimates.stored_estimates(spark, store).collect()}
    assert (got["02"].reports, got["02"].addresses, got["02"].p50_km) == (1, 0, None)
    both = [r for r in early + late if r[0] == " 01 "]
    assert got["01"].reports == len(both)
    assert got["01"].addresses == pytest.approx(len({r[1] for r in both}), rel=0.05)
    km = sorted(np.radians(float(r[3])) * EARTH_RADIUS_KM for r in both)
    for share, value in ((0.5, got["01"].p50_km), (0.9, got["01"].p90_km)):
        assert abs(bisect.bisect_left(km, value - 1e-9) - share * len(km)) <= 0.02 * len(km) + 1
