"""Streaming versions of the incident reports.

Incident files are read as a file stream with a declared schema, so new files are
picked up as they land and files already processed are never read again (the source
records them in the checkpoint). Running counts are stateful aggregations without a
watermark: a late row for any year still updates its group, and the state (one row per
group) lives in the checkpointed state store, so a restart resumes from the last
committed batch. Each batch writes the complete result to a folder named by its number, so
a retried batch cannot double-count and a reader always finds a complete result. Counts
that need lookups of any size are made per batch and added to the totals of the batch
before. The ingest stream appends to a Parquet file sink,
which commits each batch exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from caseload.functions import age_group, event_year, has_phrase, is_closed, whole_number
from caseload.operators import flag_totals, merge_partials
from caseload.plans.stations import located_reports, weapon_codes, weapon_reports, with_nearest_station
from caseload.plans.victims import AGGRAVATED_ASSAULT
from caseload.sources import INCIDENT_SCHEMA, PERIOD_TABLES, read_table, trim_values, work_path


# Files taken per micro-batch: bounds each batch (about 128 GB of 128 MB files) so a large
# backlog is worked off in steps, each committed to the checkpoint before the next.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def incident_stream(
    spark: SparkSession,
    source_glob: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    schema=INCIDENT_SCHEMA,
) -> DataFrame:
    """Stream of incident rows from Parquet files matching ``source_glob`` (a file or folder glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob)


def period_glob(tables_dir: str, tables: Sequence[str] = tuple(PERIOD_TABLES.values())) -> str:
    """A glob matching the period tables under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet"


def _start(
    stream: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str, mode: str, processing_time: str | None
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/progress").foreachBatch(write)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _write_totals(totals: DataFrame, out_dir: str, batch_id: int) -> None:
    # One file, since a file appears whole or not at all; totals have one row per group. They are
    # gathered after grouping: coalesce would make a single task group all rows.
    totals.repartition(1).write.mode("overwrite").parquet(f"{out_dir}/result/batch={batch_id}")


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals of the last complete batch that :func:`start_counts` or a similar job wrote to ``out_dir``."""
    results = spark.read.parquet(f"{out_dir}/result")
    last = results.agg(F.max("batch")).first()[0]
    return results.where(F.col("batch") == F.lit(last)).drop("batch")


def start_counts(result: DataFrame, out_dir: str, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping a streaming aggregate's full result current; :func:`read_counts` reads it.

    Progress and state live in ``<out_dir>/progress``; restarting with the same folder
    resumes from the last committed batch. With ``processing_time`` (such as ``"1 minute"``)
    the query keeps running on that schedule; without it, it processes the files present now
    and stops.
    """
    return _start(result, lambda batch, number: _write_totals(batch, out_dir, number), out_dir, "complete", processing_time)


def running_victim_age_groups(stream: DataFrame, phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """Streaming victims per age group (Unknown for a missing age) among rows matching ``phrase``."""
    label = age_group(whole_number("vict_age"), "Unknown").alias("age_group")
    return stream.where(has_phrase("crm_cd_desc", phrase)).groupBy(label).agg(
        F.count(F.lit(1)).alias("victim_count")
    )


def running_closure_totals(stream: DataFrame) -> DataFrame:
    """Streaming total and closed cases per (strict year, trimmed precinct)."""
    rows = stream.select(
        event_year("date_occ").alias("year"),
        F.trim("area_name").alias("precinct"),
        is_closed("status_desc").alias("_closed"),
    )
    return flag_totals(rows, ["year", "precinct"], F.col("_closed"), "total_cases", "closed_cases")


def start_weapon_station_counts(
    stream: DataFrame, code_lines: DataFrame, stations: DataFrame, out_dir: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping weapon-related reports and summed distances per nearest station current.

    Each batch is counted like a stored table, so the lookups may have any size and are read
    anew. Its counts are added to the totals that the batch before it wrote; see
    :func:`start_counts` for progress and schedule.
    """

    def write(batch: DataFrame, number: int) -> None:
        points = located_reports(weapon_reports(batch, weapon_codes(code_lines)))
        totals = with_nearest_station(points, stations).groupBy("division").agg(
            F.count(F.lit(1)).alias("crime_count"), F.sum("distance_km").alias("total_km")
        )
        if number > 0:
            before = batch.sparkSession.read.parquet(f"{out_dir}/result/batch={number - 1}")
            totals = merge_partials([before, totals], ["division"], ["crime_count", "total_km"])
        _write_totals(totals, out_dir, number)

    return _start(stream, write, out_dir, "append", processing_time)


def _run_counts(spark: SparkSession, result: DataFrame, out_dir: str | None, purpose: str) -> DataFrame:
    out_dir = out_dir or work_path(spark, purpose)
    start_counts(result, out_dir).awaitTermination()
    return read_counts(spark, out_dir)


def streaming_victim_age_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep aggravated-assault victim counts per age group current as incident files stream in."""
    stream = incident_stream(spark, period_glob(tables_dir))
    counts = _run_counts(spark, running_victim_age_groups(stream), out_dir, "victims-stream")
    return counts.orderBy(F.col("victim_count").desc(), "age_group")


def streaming_closure_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain total and closed case counts per year and precinct as incident files stream in."""
    stream = incident_stream(spark, period_glob(tables_dir))
    return _run_counts(spark, running_closure_totals(stream), out_dir, "closure-stream")


def streaming_weapon_station_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count streaming weapon-related reports by nearest station against fixed lookups."""
    out_dir = out_dir or work_path(spark, "weapon-stream")
    stream = incident_stream(spark, period_glob(tables_dir))
    codes, sites = read_table(spark, tables_dir, "mo_code_lines"), read_table(spark, tables_dir, "police_stations")
    start_weapon_station_counts(stream, codes, sites, out_dir).awaitTermination()
    average = (F.col("total_km") / F.col("crime_count")).alias("average_distance_km")
    counts = read_counts(spark, out_dir).select("division", "crime_count", average)
    return counts.orderBy(F.col("crime_count").desc(), "division")


# Columns written by the incremental ingest, in order.
INGESTED_COLUMNS = (
    "source", "dr_no", "date_occ", "area_name", "crm_cd_desc", "vict_age", "status_desc", "mocodes", "lat", "lon",
)


def ingest_stream(stream: DataFrame, sources: dict[str, str] = None) -> DataFrame:
    """Trimmed incident rows tagged with ``source``, the period named by the file they came from.

    ``sources`` maps a table name to its source label (the period tables by default). The table
    may be a file of that name or a folder of files; of any other file, the name is the source.
    """
    sources = sources or {table: label for label, table in PERIOD_TABLES.items()}
    path = F.col("_metadata.file_path")
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]+)", 1)
    label = F.coalesce(*[F.when(path.rlike(rf"/{re.escape(k)}(\.[^/]*)?(/|$)"), F.lit(v)) for k, v in sources.items()], stem)
    rows = stream.select(*INCIDENT_SCHEMA.fieldNames(), label.alias("source"))
    return trim_values(rows).select(*INGESTED_COLUMNS)


def ingest_files(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream of incident files to the Parquet table at ``table_path``; returns the query.

    The checkpoint records which files were ingested and which batches were committed,
    so a stop at any point and a restart neither lose nor repeat a file.
    """
    writer = (
        ingest_stream(stream).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def incremental_incident_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest incident files as they arrive, appending to the stored table; return the table."""
    out_dir = out_dir or work_path(spark, "ingest-stream")
    stream = incident_stream(spark, period_glob(tables_dir))
    ingest_files(stream, f"{out_dir}/table", f"{out_dir}/progress").awaitTermination()
    return spark.read.parquet(f"{out_dir}/table")


INCREMENTAL_INCIDENT_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS source, dr_no, "
    + ", ".join(f"trim({c}) AS {c}" for c in INGESTED_COLUMNS[2:])
    + f" FROM {table}"
    for label, table in PERIOD_TABLES.items()
)
