"""Bursts of incidents, kept current while reports stream in.

Incidents of one area that follow each other closely form a run, and a run with enough reports is
a burst. Each batch leaves its incidents in a stored table and merges its times with the runs
known so far. Only runs that got new incidents are counted again, from the months they lie in, so
a late report may still lengthen an old run or join two of them, and none is dropped.

Runs of an area are at most as many as its minutes, however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.functions import event_timestamp
from caseload.sources import work_path
from caseload.streaming.incidents import _start, _write_totals, incident_stream, period_glob, read_counts

_STORED = "area string, at timestamp_ntz, dr_no long, batch int, month int"


def incident_time(day: Column | str, clock: Column | str) -> Column:
    """The day of one text and the 24-hour clock (``5``, ``1830``) of another as one time, or null."""
    date = event_timestamp(day, lenient=True)
    digits = F.trim(F.col(clock) if isinstance(clock, str) else clock)
    hhmm = F.when(digits.rlike("^[0-9]{1,4}$"), F.lpad(digits, 4, "0"))
    hour, minute = (F.substring(hhmm, at, 2).try_cast("int") for at in (1, 3))
    # The day stands here once, as Spark parses it anew for each mention.
    midnight = date.cast("date").cast("timestamp_ntz")
    return F.when((hour < 24) & (minute < 60), midnight + F.make_dt_interval(hours=hour, mins=minute))


def _month(at: str) -> Column:
    return (F.year(at) * 12 + F.month(at)).cast("int")


def _merged(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Join the spans of an area that lie at most ``gap_minutes`` apart.

    ``reports`` is kept where nothing new (a span without ``reports``) was added, and null elsewhere.
    """
    order = Window.partitionBy("area").orderBy("first_at", "last_at")
    reached = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_at") > reached + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True)).cast("int")
    return (
        spans.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("area", "run")
        .agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
            F.when(F.count("*") == F.count("reports"), F.max("reports")).alias("reports"),
        )
        .drop("run")
    )


def start_bursts(stream: DataFrame, out_dir: str, gap_minutes: int = 120, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the runs of incidents current; :func:`read_bursts` reads them.

    Progress, incidents and runs live in ``out_dir``; a restart with the same folder resumes from
    the last committed batch, and a batch that runs twice replaces what it wrote. Without
    ``processing_time`` the query takes the files present now and stops.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(F.trim("area").alias("area"), incident_time("date_occ", "time_occ").alias("at"), "dr_no")
        new = rows.filter("area is not null and at is not null").distinct().withColumn("month", _month("at"))
        path = f"{out_dir}/incidents/batch={number}"
        # Each month goes to one task; otherwise every task would write a small file for every month.
        new.repartition("month").write.mode("overwrite").partitionBy("month").parquet(path)
        stored = spark.read.schema(_STORED).parquet(f"{out_dir}/incidents")
        times = stored.filter(F.col("batch") == number).select("area", "at").distinct()
        spans = times.select("area", F.col("at").alias("first_at"), F.col("at").alias("last_at"), F.lit(None).cast("long").alias("reports"))
        if number > 0:
            spans = spans.unionByName(spark.read.parquet(f"{out_dir}/result/batch={number - 1}"))
        runs = _merged(spans, gap_minutes).checkpoint()
        grown = runs.filter("reports is null").select(
            F.col("area").alias("of"), "first_at", "last_at", F.explode(F.sequence(_month("first_at"), _month("last_at"))).alias("in_month")
        )
        inside = (F.col("area") == F.col("of")) & (F.col("month") == F.col("in_month")) & F.col("at").between(F.col("first_at"), F.col("last_at"))
        counted = (
            stored.filter(F.col("batch") <= number).join(grown, inside)
            .select("area", "first_at", "last_at", "dr_no").distinct()
            .groupBy("area", "first_at", "last_at").agg(F.count("dr_no").alias("reports"))
        )
        _write_totals(runs.filter("reports is not null").unionByName(counted), out_dir, number)

    return _start(stream, write, out_dir, "append", processing_time)


def read_bursts(spark: SparkSession, out_dir: str, min_reports: int = 3) -> DataFrame:
    """``area``, ``first_at``, ``last_at`` and distinct ``reports`` of each run with at least ``min_reports``."""
    runs = read_counts(spark, out_dir).filter(F.col("reports") >= min_reports)
    return runs.select("area", "first_at", "last_at", "reports")


def streaming_incident_bursts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, gap_minutes: int = 120, min_reports: int = 3
) -> DataFrame:
    """Bursts of incidents per area, found while incident files stream in."""
    out_dir = out_dir or work_path(spark, "bursts-stream")
    start_bursts(incident_stream(spark, period_glob(tables_dir)), out_dir, gap_minutes).awaitTermination()
    return read_bursts(spark, out_dir, min_reports)


# Each incident after a pause begins a new run.
STREAMING_INCIDENT_BURSTS_SQL = """
WITH days AS (SELECT trim(area) AS area, dr_no, trim(time_occ) AS clock, coalesce(
                CASE WHEN regexp_full_match(trim(date_occ), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]')
                     THEN try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p') END,
                CASE WHEN regexp_full_match(trim(date_occ), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(date_occ), '%m/%d/%Y') END) AS day
              FROM (SELECT area, dr_no, time_occ, date_occ FROM incidents_2010s UNION ALL SELECT area, dr_no, time_occ, date_occ FROM incidents_2020s)),
     times AS (SELECT area, dr_no, date_trunc('day', day) + to_minutes(60 * CAST(left(lpad(clock, 4, '0'), 2) AS BIGINT)
                      + CAST(right(lpad(clock, 4, '0'), 2) AS BIGINT)) AS moment
               FROM days WHERE day IS NOT NULL AND area IS NOT NULL AND regexp_full_match(clock, '[0-9]{1,4}')
               AND left(lpad(clock, 4, '0'), 2) < '24' AND right(lpad(clock, 4, '0'), 2) < '60'),
     marked AS (SELECT *, moment > lag(moment) OVER (PARTITION BY area ORDER BY moment) + INTERVAL 120 MINUTE AS begins FROM times),
     runs AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY area ORDER BY moment RANGE UNBOUNDED PRECEDING) AS run FROM marked)
SELECT area, min(moment) AS first_at, max(moment) AS last_at, count(DISTINCT dr_no) AS reports FROM runs GROUP BY area, run HAVING reports >= 3
"""
