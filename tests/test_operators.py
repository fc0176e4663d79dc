"""DataFrame operators: each bounded-broadcast path must equal its shuffle-based fallback,
and ranking helpers must equal plain window ranks."""

from __future__ import annotations

import random

import pytest
from helpers import normalized
from pyspark.sql import Window
from pyspark.sql import functions as F

from caseload.operators import (
    add_counts,
    flag_tokens,
    flag_totals,
    merge_partials,
    nearest_site,
    semi_join_tokens,
    site_pairs,
    top_k,
)
from caseload.functions import tokens
from caseload.plans import codes, quality
from caseload.streaming import incidents


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(3)
    rows = [(i, 33.7 + rng.random() * 0.6, -118.7 + rng.random() * 0.6) for i in range(400)]
    rows += [(1000, 34.05, -118.25), (1001, 34.05, -118.25)]  # sit exactly on a shared site position
    return spark.createDataFrame(rows, "id long, lat double, lon double")


@pytest.fixture(scope="module")
def sites(spark):
    rng = random.Random(5)
    rows = [(f"S{i:02d}", 33.7 + rng.random() * 0.6, -118.7 + rng.random() * 0.6) for i in range(23)]
    rows += [("A-twin", 34.05, -118.25), ("B-twin", 34.05, -118.25), ("no-lat", None, -118.3)]
    return spark.createDataFrame(rows, "name string, s_lat double, s_lon double")


def test_nearest_site_by_index_equals_single_broadcast(points, sites):
    one = nearest_site(points, sites, "lat", "lon", "s_lat", "s_lon", "name", max_inline_sites=0)
    indexed = nearest_site(
        points, sites, "lat", "lon", "s_lat", "s_lon", "name", max_inline_sites=0, max_array_sites=4
    )
    assert normalized(one.collect()) == normalized(indexed.collect())
    assert one.count() == points.count()
    got = {r["id"]: r["name"] for r in one.where("id >= 1000").collect()}
    assert got == {1000: "A-twin", 1001: "A-twin"}


def test_nearest_site_keeps_a_numeric_key_type(spark, points):
    numbered = spark.createDataFrame([(7, 34.05, -118.25), (3, 33.75, -118.29)], "id2 long, s_lat double, s_lon double")
    got = nearest_site(points, numbered, "lat", "lon", "s_lat", "s_lon", "id2")
    assert dict(got.dtypes)["id2"] == "bigint"
    assert {r["id2"] for r in got.collect()} <= {7, 3}


def test_nearest_site_with_no_usable_site_is_empty(spark, points):
    empty = spark.createDataFrame([("x", None, None)], "name string, s_lat double, s_lon double")
    assert nearest_site(points, empty, "lat", "lon", "s_lat", "s_lon", "name").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_site_plans_never_shuffle_points(points, sites):
    few = _plan(nearest_site(points, sites, "lat", "lon", "s_lat", "s_lon", "name"))
    assert "ArrowEvalPython" in few and "Exchange" not in few
    many = _plan(nearest_site(points, sites, "lat", "lon", "s_lat", "s_lon", "name", max_inline_sites=0))
    assert "BroadcastExchange" in many
    assert "Exchange hashpartitioning" not in many and "Exchange RoundRobin" not in many


def test_nearest_site_paths_agree(points, sites):
    few = nearest_site(points, sites, "lat", "lon", "s_lat", "s_lon", "name")
    many = nearest_site(points, sites, "lat", "lon", "s_lat", "s_lon", "name", max_inline_sites=0)
    a = {r["id"]: (r["name"], r["distance_km"]) for r in few.collect()}
    b = {r["id"]: (r["name"], r["distance_km"]) for r in many.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1], abs=1e-9)


def test_site_pairs_counts_every_ordered_pair(sites):
    pairs = site_pairs(sites, "s_lat", "s_lon", "name")
    assert pairs.count() == 25 * 25


@pytest.fixture(scope="module")
def coded(spark):
    rows = [(1, "0416 1822"), (2, "  2004  "), (3, None), (4, ""), (5, "9999 0416 0416"), (6, "1822")]
    return spark.createDataFrame(rows, "id long, mocodes string")


# Lookup sizes that select each plan: constant array, broadcast row, shuffle join.
LOOKUP_PATHS = [{}, {"max_inline_values": 0}, {"max_inline_values": 0, "max_broadcast_rows": 1}]


@pytest.mark.parametrize("limits", LOOKUP_PATHS)
def test_semi_join_tokens_every_path(spark, coded, limits):
    lookup = spark.createDataFrame([("0416",), ("2004",), ("",), (None,)], "mo_code string")
    kept = semi_join_tokens(coded, tokens("mocodes"), lookup, "mo_code", **limits)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 5]


@pytest.mark.parametrize("limits", LOOKUP_PATHS)
def test_flag_tokens_keeps_every_row_on_every_path(spark, coded, limits):
    lookup = spark.createDataFrame([("0416",), ("2004",)], "mo_code string")
    flagged = flag_tokens(coded, tokens("mocodes"), lookup, "mo_code", "hit", **limits)
    want = {1: True, 2: True, 3: False, 4: False, 5: True, 6: False}
    assert {r["id"]: r["hit"] for r in flagged.collect()} == want


def test_small_lookup_becomes_a_constant_filter(spark, coded):
    lookup = spark.createDataFrame([("0416",)], "mo_code string")
    plan = _plan(semi_join_tokens(coded, tokens("mocodes"), lookup, "mo_code"))
    assert "Join" not in plan and "Exchange" not in plan


def test_semi_join_tokens_with_empty_lookup_keeps_nothing(spark, coded):
    lookup = spark.createDataFrame([("",)], "mo_code string")
    assert semi_join_tokens(coded, tokens("mocodes"), lookup, "mo_code").count() == 0


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(11)
    rows = [(g, f"p{i}", float(rng.choice([1, 2, 2, 3, 5, 8]))) for g in ("a", "b", None) for i in range(12)]
    return spark.createDataFrame(rows, "g string, p string, v double")


def test_top_k_with_ties_equals_window_rank(scores):
    got = top_k(scores, ["g"], [F.col("v").desc()], 3, ties=True)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = scores.withColumn("rank", F.rank().over(w)).where("rank <= 3")
    assert normalized(got.collect()) == normalized(want.collect())


def test_top_k_exact_numbers_the_sorted_rows(scores):
    exact = top_k(scores, ["g"], [F.col("v").desc(), F.col("p").asc()], 3, ties=False)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("p").asc())
    want = scores.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert normalized(exact.collect()) == normalized(want.collect())



def test_merge_partials_over_any_split_equals_one_aggregation(spark, scores):
    flagged = scores.withColumn("hit", F.col("v") > 2)
    whole = flag_totals(flagged, ["g"], F.col("hit"))
    parts = [flag_totals(flagged.where(cond), ["g"], F.col("hit")) for cond in ("v <= 2", "v > 2 AND v < 8", "v >= 8")]
    merged = merge_partials(parts, ["g"], ["total_cases", "flagged_cases"])
    assert normalized(whole.collect()) == normalized(merged.collect())


def test_add_counts_fills_missing_sides_with_zero(spark):
    left = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long")
    right = spark.createDataFrame([("b", 4), ("c", 3)], "k string, n long")
    assert normalized(add_counts(left, right, ["k"], "n").collect()) == [("a", 2), ("b", 5), ("c", 3)]


def test_totals_are_grouped_by_many_tasks_and_written_as_one_file(spark, tmp_path):
    rows = spark.range(100).repartition(4, "id").groupBy("id").count()
    incidents._write_totals(rows.withColumn("task", F.spark_partition_id()), str(tmp_path), 0)
    assert len(list(tmp_path.glob("result/batch=0/*.parquet"))) == 1
    got = spark.read.parquet(str(tmp_path / "result"))
    assert got.count() == 100 and got.select("task").distinct().count() == 4


def test_numbers_of_two_tables_are_grouped_in_tasks_of_bounded_size(spark):
    early = spark.createDataFrame([(i,) for i in [*range(300), 5, None]], "dr_no long")
    late = spark.createDataFrame([(i,) for i in [*range(290, 600), 295, None]], "dr_no long")
    shared = quality.shared_numbers([early, late], task_rows=20)
    assert shared.rdd.getNumPartitions() == 31
    assert sorted(r.dr_no for r in shared.collect()) == list(range(290, 300))


def test_pairs_of_codes_need_no_search_for_larger_sets(spark, monkeypatch):
    monkeypatch.setattr(codes, "FPGrowth", None)
    rows = [(i, f"a{i % 9} b{i % 9} c{i}") for i in range(90)]
    got = codes.frequent_combinations(spark.createDataFrame(rows, "dr_no long, mocodes string")).collect()
    assert sorted((r.mo_codes, r.reports) for r in got) == [(f"a{i} b{i}", 10) for i in range(9)]
