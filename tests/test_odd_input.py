"""Input that once changed an answer: odd number text, tables stored as folders, empty period tables."""

import pytest
from pyspark.sql import functions as F

from caseload.functions import money, number
from caseload.plans import income, quality, stations
from caseload.sources import PERIOD_TABLES, read_table
from caseload.streaming import incremental_incident_ingest


@pytest.mark.parametrize(
    "text, want",
    [("NaN", None), ("Infinity", None), ("inf", None), ("34.05d", None), ("1e400", None), (" 34.05 ", 34.05), ("-118.", -118.0), ("1e2", 100.0), (".5", 0.5), ("", None), (None, None)],
)
def test_only_finite_numbers_are_read(spark, text, want):
    row = spark.createDataFrame([(text,)], "v string").select(number("v").alias("n"), money("v").alias("m")).first()
    assert (row.n, row.m) == (want, want)


def test_infinite_latitude_does_not_fail_the_grid(spark, small_dir, tmp_path):
    for number_, table in enumerate(PERIOD_TABLES.values()):
        rows = read_table(spark, small_dir, table).limit(20)
        rows = rows.withColumn("lat", F.lit("Infinity")) if number_ else rows
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    assert stations.grid_cell_density(spark, str(tmp_path)).count() > 0


def test_tables_stored_as_folders_keep_their_source(spark, small_dir, tmp_path):
    for table in PERIOD_TABLES.values():
        read_table(spark, small_dir, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got = incremental_incident_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.source for r in got.select("source").distinct().collect()} == set(PERIOD_TABLES)


def test_census_header_is_dropped_from_every_file(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "census_lines")
    lines.repartition(5).write.parquet(f"{tmp_path}/census_lines.parquet")
    whole = income.census_fields_by_position(spark, small_dir)
    spread = income.census_fields_by_position(spark, str(tmp_path))
    assert whole.exceptAll(spread).count() == 0 and spread.exceptAll(whole).count() == 0


def test_empty_period_table_still_lists_all_checks(spark, small_dir, tmp_path):
    for number_, table in enumerate(PERIOD_TABLES.values()):
        rows = read_table(spark, small_dir, table)
        (rows.limit(0) if number_ else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    got = quality.incident_quality_summary(spark, str(tmp_path)).collect()
    assert len(got) == 16 and all(r["rows"] == 0 for r in got if r.source == list(PERIOD_TABLES)[1])
