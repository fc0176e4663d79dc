"""Estimates of each area's addresses and station distances, kept up to date file by file.

Each delivered file leaves small sketches in a stored table: one of the different addresses and
one of the distances to the nearest station. Sketches of several files merge into those of all
their reports, so a file that comes again is the only one that is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import address, is_located, number
from caseload.plans.stations import with_nearest_station

# Sizes of the sketches: about 0.8 % standard error of distinct counts, and ranks within about 0.5 %.
ADDRESS_SKETCH_BITS = 14
DISTANCE_SKETCH_SIZE = 800


def partial_estimates(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """``area``, its ``reports`` and the sketches of its addresses and distances."""
    lat, lon = number("lat"), number("lon")
    placed = is_located(lat, lon)
    points = reports.select(
        F.trim("area").alias("area"), address("location").alias("address"), F.when(placed, lat).alias("lat"), F.when(placed, lon).alias("lon")
    )
    return with_nearest_station(points, stations).groupBy("area").agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg("address", F.lit(ADDRESS_SKETCH_BITS)).alias("addresses"),
        F.kll_sketch_agg_double("distance_km", F.lit(DISTANCE_SKETCH_SIZE)).alias("distances"),
    )


def deliver(reports: DataFrame, stations: DataFrame, file: str, store: str) -> None:
    """Store the estimates of ``file`` in the table at ``store``, replacing what it left there before.

    Files without reports can't replace an earlier part; all others can, at any time.
    """
    partial = partial_estimates(reports, stations).withColumn("file", F.lit(file))
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(store)


def stored_estimates(spark: SparkSession, store: str) -> DataFrame:
    """``area``, ``reports``, ``addresses``, ``p50_km`` and ``p90_km`` over all delivered files.

    Distances are null where an area has no located report.
    """
    merged = spark.read.parquet(store).groupBy("area").agg(
        F.sum("reports").alias("reports"), F.hll_union_agg("addresses").alias("addresses"), F.kll_merge_agg_double("distances").alias("distances")
    )
    some = F.kll_sketch_get_n_double("distances") > 0

    def quantile(share: float):
        return F.when(some, F.kll_sketch_get_quantile_double("distances", F.lit(share)))

    return merged.select(
        "area", "reports", F.hll_sketch_estimate("addresses").alias("addresses"), quantile(0.5).alias("p50_km"), quantile(0.9).alias("p90_km")
    )
