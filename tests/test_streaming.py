"""Streaming jobs: a run stopped after the first file and restarted from its saved progress
must end with the same result as the batch report, and no file may be read twice."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from helpers import normalized

from caseload.plans import precincts, stations, victims
from caseload.sources import PERIOD_TABLES
from caseload.streaming import bursts
from caseload.streaming import incidents as streams

EARLY, LATE = PERIOD_TABLES["2010s"], PERIOD_TABLES["2020s"]


@pytest.fixture()
def arriving(tmp_path, odd_dir):
    """A landing folder that receives the odd copy's lookups and its first period file."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("mo_code_lines", "police_stations"):
        shutil.copy(f"{odd_dir}/{name}.parquet", landing / f"{name}.parquet")
    shutil.copy(f"{odd_dir}/{EARLY}.parquet", landing / f"{EARLY}.parquet")

    def deliver_rest():
        shutil.copy(f"{odd_dir}/{LATE}.parquet", landing / f"{LATE}.parquet")

    return str(landing), str(tmp_path / "out"), deliver_rest


@pytest.mark.parametrize(
    "stream_job, batch_job",
    [
        (streams.streaming_victim_age_groups, victims.victim_age_groups_udf),
        (streams.streaming_closure_totals, precincts.precinct_year_closure_totals),
        (streams.streaming_weapon_station_counts, stations.weapon_crimes_by_station),
    ],
)
def test_restart_gives_the_batch_answer(spark, odd_dir, arriving, stream_job, batch_job):
    landing, out, deliver_rest = arriving
    first = stream_job(spark, landing, out).collect()
    assert first, "the first file alone already gives counts"
    deliver_rest()
    final = stream_job(spark, landing, out).collect()
    assert normalized(final) == normalized(batch_job(spark, odd_dir).collect())


def test_weapon_counts_with_many_codes_and_a_repeated_batch(spark, odd_dir, arriving, monkeypatch):
    """Lookups above every size limit, and a batch that ran before its progress was saved."""
    from caseload.operators import lookup

    monkeypatch.setattr(stations, "semi_join_tokens", lambda *a: lookup.semi_join_tokens(*a, max_broadcast_rows=1, max_inline_values=1))
    landing, out, deliver_rest = arriving
    streams.streaming_weapon_station_counts(spark, landing, out)
    deliver_rest()
    streams.streaming_weapon_station_counts(spark, landing, out)
    commits = sorted(Path(out, "progress", "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for file in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
        file.unlink(missing_ok=True)
    final = streams.streaming_weapon_station_counts(spark, landing, out).collect()
    assert normalized(final) == normalized(stations.weapon_crimes_by_station(spark, odd_dir).collect())


def test_incremental_ingest_neither_loses_nor_repeats(spark, odd_dir, arriving):
    landing, out, deliver_rest = arriving
    first = streams.incremental_incident_ingest(spark, landing, out).count()
    early_rows = spark.read.parquet(f"{odd_dir}/{EARLY}.parquet").count()
    assert first == early_rows
    deliver_rest()
    table = streams.incremental_incident_ingest(spark, landing, out)
    late_rows = spark.read.parquet(f"{odd_dir}/{LATE}.parquet").count()
    assert table.count() == early_rows + late_rows
    # A third run with nothing new reads no file again.
    assert streams.incremental_incident_ingest(spark, landing, out).count() == early_rows + late_rows
    sources = {r["source"]: r["count"] for r in table.groupBy("source").count().collect()}
    assert sources == {"2010s": early_rows, "2020s": late_rows}


def test_a_scheduled_stream_picks_up_new_files(spark, odd_dir, arriving):
    landing, out, deliver_rest = arriving
    stream = streams.incident_stream(spark, streams.period_glob(landing))
    query = streams.start_counts(streams.running_closure_totals(stream), out, processing_time="1 second")
    try:
        query.processAllAvailable()
        deliver_rest()
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.read_counts(spark, out).collect()
    assert normalized(got) == normalized(precincts.precinct_year_closure_totals(spark, odd_dir).collect())


@pytest.mark.parametrize("first", [EARLY, LATE])
def test_late_reports_join_bursts(spark, tmp_path, first):
    """Two files, in either order, with a report in the second that connects two runs; all made up."""
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def deliver(table, rows):
        full = [(n, " 01 ", day, clock) for n, day, clock in rows]
        df = spark.createDataFrame(full, "dr_no long, area string, date_occ string, time_occ string")
        df.coalesce(1).write.parquet(str(landing / f"{table}.parquet"))
        return bursts.streaming_incident_bursts(spark, str(landing), out, min_reports=2).collect()

    day = "12/31/2020 12:00:00 AM"
    files = {
        EARLY: [(1, day, "2200"), (1, day, "2200"), (2, "01/01/2021", " 130 "), (3, "01/05/2021", "5"), (4, day, "2460"), (5, "soon", "1")],
        LATE: [(6, day, "2359"), (1, day, "2201"), (7, "01/05/2021", "206")],
    }
    deliver(first, files.pop(first))
    ((other, rows),) = files.items()
    assert normalized(deliver(other, rows)) == [("01", "2020-12-31 22:00:00", "2021-01-01 01:30:00", 3)]


def test_a_batch_stores_each_month_in_one_file(spark, tmp_path):
    """However many tasks bring the incidents; all made up."""
    rows = [(i, "01", f"{i % 12 + 1:02d}/05/2020", "5") for i in range(240)]
    spark.createDataFrame(rows, "dr_no long, area string, date_occ string, time_occ string").write.parquet(str(tmp_path / f"{EARLY}.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = bursts.streaming_incident_bursts(spark, str(tmp_path), str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.reports for r in got] == [20] * 12
    assert len(list(tmp_path.glob("out/incidents/batch=0/month=*/*.parquet"))) == 12
