"""Station reports: weapon-related incidents, nearest police stations and distances.

Weapon codes come from the modus-operandi code list (a whole-word 'gun' or 'weapon' in
the description). Reports keep their row when any of their code tokens is a weapon
code; the code set is size-checked and broadcast as one array, so the report tables are
filtered where they lie. Each located report then takes its nearest station from a
broadcast array of stations (see ``caseload.operators.nearest``): one output row per
report, no pairs materialised and no shuffle of the reports before the final
per-station aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import (
    code_part,
    description_part,
    event_year,
    has_word,
    is_located,
    number,
    tokens,
)
from caseload.operators import nearest_site, semi_join_tokens, site_pairs
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports, read_table

# Words whose whole-word presence in a code description marks a weapon code.
WEAPON_WORDS = ("gun", "weapon")

_READ = ["dr_no", "date_occ", "area_name", "mocodes", "lat", "lon"]


def split_code_text(code_lines: DataFrame, column: str = "value") -> DataFrame:
    """Split raw code-list lines at the first space into ``mo_code`` and ``description``, both trimmed."""
    return code_lines.select(code_part(column).alias("mo_code"), description_part(column).alias("description"))


def weapon_codes(code_lines: DataFrame, words: Sequence[str] = WEAPON_WORDS) -> DataFrame:
    """Distinct non-empty codes whose lower-cased description holds any of ``words`` as a whole word."""
    codes = split_code_text(code_lines)
    return codes.where((F.col("mo_code") != "") & has_word("description", words)).select("mo_code").distinct()


def located_reports(reports: DataFrame) -> DataFrame:
    """Reports whose trimmed lat and lon read as numbers that are not both zero, as doubles."""
    typed = reports.withColumn("lat", number("lat")).withColumn("lon", number("lon"))
    return typed.where(is_located("lat", "lon"))


def weapon_reports(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Reports citing at least one weapon code among the blank-separated tokens of ``mocodes``."""
    return semi_join_tokens(reports, tokens("mocodes"), codes, "mo_code")


def with_nearest_station(located: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach ``division`` and ``distance_km`` of the nearest station with numeric x (lon) and y (lat)."""
    st = stations.select("division", number("y").alias("_s_lat"), number("x").alias("_s_lon"))
    return nearest_site(located, st, "lat", "lon", "_s_lat", "_s_lon", "division")


def per_station(assigned: DataFrame, keys: Sequence[str] = ("division",), count_name: str = "crime_count") -> DataFrame:
    return assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.avg("distance_km").alias("average_distance_km")
    )


def weapon_assignments(spark: SparkSession, tables_dir: str, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Located weapon-related reports with their nearest station and distance."""
    reports = incident_reports(spark, tables_dir, columns=[*_READ, *extra_columns])
    codes = weapon_codes(read_table(spark, tables_dir, "mo_code_lines"))
    points = located_reports(weapon_reports(reports, codes))
    return with_nearest_station(points, read_table(spark, tables_dir, "police_stations"))


def weapon_types_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weapon-coded located reports per nearest station and recorded weapon description.

    Reports, weapon codes and the nearest-station rule are those of the weapon-crime
    report; ``weapon_desc`` is trimmed and null when no weapon was recorded.
    """
    assigned = weapon_assignments(spark, tables_dir, extra_columns=["weapon_desc"])
    return assigned.groupBy("division", F.trim("weapon_desc").alias("weapon_desc")).agg(
        F.count(F.lit(1)).alias("crime_count"), F.avg("distance_km").alias("average_distance_km")
    )


def weapon_code_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes whose description names a gun or a weapon as a whole word."""
    return weapon_codes(read_table(spark, tables_dir, "mo_code_lines"))


def weapon_crimes_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weapon-related incidents per nearest station with the mean distance to it."""
    return per_station(weapon_assignments(spark, tables_dir)).orderBy(
        F.col("crime_count").desc(), F.col("division").asc()
    )


def weapon_crimes_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weapon-related incidents per nearest station and strict occurrence year."""
    assigned = weapon_assignments(spark, tables_dir).withColumn("year", event_year("date_occ"))
    return per_station(assigned, ["division", "year"])


def report_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located report of both periods with its nearest station and distance."""
    located = located_reports(incident_reports(spark, tables_dir, columns=_READ))
    return with_nearest_station(located, read_table(spark, tables_dir, "police_stations"))


def nearest_station_per_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located report with its nearest police station and the great-circle distance."""
    return report_assignments(spark, tables_dir).select("dr_no", "division", "distance_km")


def station_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All located reports per nearest station: count, mean and largest distance."""
    assigned = report_assignments(spark, tables_dir)
    return (
        assigned.groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.avg("distance_km").alias("average_distance_km"),
            F.max("distance_km").alias("max_distance_km"),
        )
        .orderBy(F.col("report_count").desc(), F.col("division").asc())
    )


def nearest_station_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per precinct, located reports lying nearer to another precinct's station than to their own."""
    assigned = report_assignments(spark, tables_dir).withColumn("precinct", F.trim("area_name"))
    rows = assigned.where(F.col("precinct").isNotNull())
    return (
        rows.groupBy("precinct")
        .agg(
            F.count(F.lit(1)).alias("located_reports"),
            F.sum(F.when(F.col("division") != F.col("precinct"), 1).otherwise(0)).cast("bigint").alias(
                "mismatched_reports"
            ),
        )
        .withColumn("mismatch_share", F.col("mismatched_reports") / F.col("located_reports"))
    )


def approx_distance_quantiles_by_station(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per nearest station: exact report count and approximate median and 90th-percentile distance.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n / accuracy)
    and merges partial sketches, so a station serving a third of all reports is no hot task.
    """
    assigned = report_assignments(spark, tables_dir)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        assigned.groupBy("division")
        .agg(F.count(F.lit(1)).alias("report_count"), q.alias("_q"))
        .select("division", "report_count", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"))
    )


def station_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance between every ordered pair of located stations, self-pairs included."""
    st = read_table(spark, tables_dir, "police_stations").select(
        "division", number("y").alias("_lat"), number("x").alias("_lon")
    )
    pairs = site_pairs(st, "_lat", "_lon", "division")
    return pairs.select(
        F.col("from_key").alias("from_division"), F.col("to_key").alias("to_division"), "distance_km"
    )


def grid_cell_density(spark: SparkSession, tables_dir: str, cell_degrees: float = 0.01) -> DataFrame:
    """Located reports per grid cell; a cell's south-west corner is (cell_lat, cell_lon) * cell size."""
    located = located_reports(incident_reports(spark, tables_dir, columns=_READ))
    scale = 1.0 / cell_degrees
    cells = located.select(
        F.floor(F.col("lat") * scale).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * scale).cast("int").alias("cell_lon"),
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("reports"))


def located_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per period with and without a usable position (numeric, not both zero)."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    flag = F.coalesce(is_located(number("lat"), number("lon")), F.lit(False))
    return reports.groupBy("source", flag.alias("located")).agg(F.count(F.lit(1)).alias("reports"))


def refine_sites(points: DataFrame, sites: DataFrame, rounds: int = 10) -> DataFrame:
    """Move each site to the mean position of the points nearest to it, for ``rounds`` rounds.

    ``points`` has ``lat``/``lon``; ``sites`` has ``division``/``lat``/``lon`` (doubles).
    Sites without points stay. Stops early when no site moves. Points are pinned once
    with a reliable checkpoint and every round's small site table is checkpointed too,
    so lineage stays short and a lost executor only recomputes one round.
    Returns ``division, lat, lon, reports`` with the counts of the last assignment.
    """
    pts = points.select("lat", "lon").checkpoint()
    current = sites.select("division", "lat", "lon").withColumn("reports", F.lit(0).cast("bigint")).checkpoint()
    for _ in range(rounds):
        assigned = nearest_site(pts, current.select("division", "lat", "lon").withColumnRenamed("lat", "_s_lat").withColumnRenamed("lon", "_s_lon"), "lat", "lon", "_s_lat", "_s_lon", "division")
        centres = assigned.groupBy("division").agg(
            F.avg("lat").alias("_c_lat"), F.avg("lon").alias("_c_lon"), F.count(F.lit(1)).alias("_n")
        )
        moved = current.join(centres, on="division", how="left").select(
            "division",
            F.coalesce("_c_lat", "lat").alias("lat"),
            F.coalesce("_c_lon", "lon").alias("lon"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("reports"),
            ((F.col("_c_lat").isNotNull()) & ((F.col("_c_lat") != F.col("lat")) | (F.col("_c_lon") != F.col("lon")))).alias("_moved"),
        ).checkpoint()
        current = moved.drop("_moved")
        if moved.where("_moved").limit(1).count() == 0:
            break
    return current


def station_catchment_refinement(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Stations moved toward the centre of the weapon-related reports they serve (``rounds`` rounds)."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    codes = weapon_codes(read_table(spark, tables_dir, "mo_code_lines"))
    points = located_reports(weapon_reports(reports, codes))
    stations = read_table(spark, tables_dir, "police_stations").select(
        "division", number("y").alias("lat"), number("x").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return refine_sites(points, stations, rounds)


_ROWS = R.reports("dr_no, date_occ, area_name, mocodes, lat, lon")
_LOCATED = (
    f"(SELECT row_number() OVER () AS rid, *, {R.number('lat')} AS p_lat, {R.number('lon')} AS p_lon "
    f"FROM {_ROWS} WHERE {R.located('lat', 'lon')})"
)
_WEAPON_LOCATED = (
    f"(SELECT row_number() OVER () AS rid, *, {R.number('lat')} AS p_lat, {R.number('lon')} AS p_lon "
    f"FROM {_ROWS} r WHERE {R.located('lat', 'lon')} AND EXISTS (SELECT 1 FROM {R.WEAPON_CODES} w "
    f"WHERE list_contains({R.tokens('r.mocodes')}, w.mo_code)))"
)
WEAPON_CODE_LIST_SQL = f"SELECT mo_code FROM {R.WEAPON_CODES}"
WEAPON_CRIMES_BY_STATION_SQL = (
    f"SELECT n.division, count(*) AS crime_count, avg(n.distance_km) AS average_distance_km "
    f"FROM {R.nearest(_WEAPON_LOCATED)} n GROUP BY ALL ORDER BY crime_count DESC, division"
)
WEAPON_CRIMES_BY_STATION_YEAR_SQL = (
    f"SELECT n.division, {R.strict_year('p.date_occ')} AS year, count(*) AS crime_count, "
    f"avg(n.distance_km) AS average_distance_km FROM {R.nearest(_WEAPON_LOCATED)} n "
    f"JOIN {_WEAPON_LOCATED} p USING (rid) GROUP BY ALL"
)
NEAREST_STATION_PER_REPORT_SQL = (
    f"SELECT p.dr_no, n.division, n.distance_km FROM {R.nearest(_LOCATED)} n JOIN {_LOCATED} p USING (rid)"
)
STATION_WORKLOAD_SQL = (
    f"SELECT division, count(*) AS report_count, avg(distance_km) AS average_distance_km, "
    f"max(distance_km) AS max_distance_km FROM {R.nearest(_LOCATED)} GROUP BY ALL "
    "ORDER BY report_count DESC, division"
)
NEAREST_STATION_MISMATCH_SQL = (
    "SELECT precinct, count(*) AS located_reports, CAST(sum(CASE WHEN division <> precinct THEN 1 ELSE 0 END) "
    "AS BIGINT) AS mismatched_reports, sum(CASE WHEN division <> precinct THEN 1 ELSE 0 END) / count(*) "
    f"AS mismatch_share FROM (SELECT trim(p.area_name) AS precinct, n.division FROM {R.nearest(_LOCATED)} n "
    f"JOIN {_LOCATED} p USING (rid)) WHERE precinct IS NOT NULL GROUP BY ALL"
)
STATION_PAIR_DISTANCES_SQL = (
    f"SELECT a.division AS from_division, b.division AS to_division, "
    f"{R.haversine('a.s_lat', 'a.s_lon', 'b.s_lat', 'b.s_lon')} AS distance_km "
    f"FROM {R.STATIONS} a CROSS JOIN {R.STATIONS} b"
)
GRID_CELL_DENSITY_SQL = (
    "SELECT CAST(floor(p_lat * 100.0) AS INTEGER) AS cell_lat, CAST(floor(p_lon * 100.0) AS INTEGER) AS cell_lon, "
    f"count(*) AS reports FROM {_LOCATED} GROUP BY ALL"
)
LOCATED_REPORT_COUNTS_SQL = (
    f"SELECT source, coalesce({R.located('lat', 'lon')}, false) AS located, count(*) AS reports FROM {_ROWS} GROUP BY ALL"
)
_WEAPON_TYPES_LOCATED = (
    f"(SELECT row_number() OVER () AS rid, *, {R.number('lat')} AS p_lat, {R.number('lon')} AS p_lon "
    f"FROM {R.reports('dr_no, date_occ, area_name, mocodes, lat, lon, weapon_desc')} r WHERE {R.located('lat', 'lon')} "
    f"AND EXISTS (SELECT 1 FROM {R.WEAPON_CODES} w WHERE list_contains({R.tokens('r.mocodes')}, w.mo_code)))"
)
WEAPON_TYPES_BY_STATION_SQL = (
    f"SELECT n.division, trim(p.weapon_desc) AS weapon_desc, count(*) AS crime_count, "
    f"avg(n.distance_km) AS average_distance_km FROM {R.nearest(_WEAPON_TYPES_LOCATED)} n "
    f"JOIN {_WEAPON_TYPES_LOCATED} p USING (rid) GROUP BY ALL"
)
