"""Yearly precinct totals that are kept up to date file by file.

Each delivered file leaves its partial totals in a stored table. A file that comes again
replaces its own part only, and the totals are the sum of the parts: no report of another file is
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import event_year, has_phrase, is_closed
from caseload.operators import merge_partials
from caseload.plans.victims import AGGRAVATED_ASSAULT

KEYS = ("year", "precinct")
MEASURES = ("reports", "closed_reports", "assault_reports")


def partial_totals(reports: DataFrame) -> DataFrame:
    """Reports, closed reports and aggravated assaults of one file per occurrence year and precinct."""
    return reports.groupBy(event_year("date_occ").alias("year"), F.trim("area_name").alias("precinct")).agg(
        F.count("*").alias("reports"),
        F.count_if(is_closed("status_desc")).alias("closed_reports"),
        F.count_if(has_phrase("crm_cd_desc", AGGRAVATED_ASSAULT)).alias("assault_reports"),
    )


def deliver(reports: DataFrame, file: str, store: str) -> None:
    """Store the partial totals of ``file`` in the table at ``store``, replacing what it left there before."""
    partial = partial_totals(reports)
    # A row of zeros makes sure that an empty file, too, replaces its earlier part.
    zeros = reports.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("string").alias("precinct"), *[F.lit(0).cast("long").alias(m) for m in MEASURES]
    )
    (
        partial.union(zeros)
        .withColumn("file", F.lit(file))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file")
        .parquet(store)
    )


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals over all delivered files."""
    return merge_partials([spark.read.parquet(store)], KEYS, MEASURES).filter("reports > 0")
