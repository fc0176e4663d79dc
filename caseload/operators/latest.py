"""Joins along time: what held when something happened, and what came next.

Both operators cut time into buckets. A row finds its answer among the rows of its own bucket, or
else in a summary with one row per key and bucket. A task therefore sorts one bucket of a key,
never the whole key, even where one key holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400


def _bucket(at: Column, days: int) -> Column:
    return F.floor(F.unix_seconds(at.cast("timestamp")) / (days * _DAY))


def latest_before(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], at: str, changed_at: str, value: Column, name: str = "latest", bucket_days: int = 30
) -> DataFrame:
    """Attach to each row the ``value`` of the latest change of its key up to and including ``at``.

    ``name`` is a struct of ``at`` and ``value``, or null if there is no such change. Of changes at
    one time the greatest value counts. Changes without a time or value are ignored, rows without
    a key or time keep their place and get null. Repeated changes alter nothing.
    """
    seen = (
        changes.select(*keys, F.struct(F.col(changed_at).alias("at"), value.alias("value")).alias("_change"))
        .filter("_change.at is not null and _change.value is not null")
        .withColumn("_bucket", _bucket(F.col("_change.at"), bucket_days))
        .groupBy(*keys, "_bucket", "_change.at")
        .agg(F.max("_change").alias("_change"))
        .drop("at")
    )
    asked = rows.withColumn("_row", F.struct(*rows.columns)).withColumn("_bucket", _bucket(F.col(at), bucket_days))
    both = asked.select(*keys, "_bucket", F.col(at).alias("_at"), F.lit(1).alias("_asks"), "_row", F.lit(None).cast(seen.schema["_change"].dataType).alias("_change")).unionByName(
        seen.select(*keys, "_bucket", F.col("_change.at").alias("_at"), F.lit(0).alias("_asks"), "_change"), allowMissingColumns=True
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_at", "_asks")
    found = both.withColumn("_inside", F.last("_change", ignorenulls=True).over(inside)).filter("_asks = 1")
    # The last change of each bucket, carried to the key's later buckets; few rows per key.
    ends = both.groupBy(*keys, "_bucket").agg(F.max("_change").alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_in"), F.last("_end", ignorenulls=True).over(earlier).alias("_before")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_bucket").eqNullSafe(F.col("_in"))]
    known = F.col(at).isNotNull()
    for key in keys:
        known = known & F.col(key).isNotNull()
    return (
        found.join(carried, same, "left")
        .select("_row.*", F.coalesce("_inside", "_before").alias(name))
        .withColumn(name, F.when(known, F.col(name)))
    )


def next_in_group(rows: DataFrame, key: str, order: Sequence[str], name: str = "next", bucket_days: int = 30) -> DataFrame:
    """Attach to each row the ``order`` columns of the row that follows it in its group, as a struct.

    The first column of ``order`` is a time, and together they must tell all rows of a group apart.
    The last row of a group gets null.
    """
    rows = rows.withColumn("_bucket", _bucket(F.col(order[0]), bucket_days))
    entry = F.struct(*order)
    inside = F.lead(entry).over(Window.partitionBy(key, "_bucket").orderBy(*order))
    starts = rows.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_in")).agg(F.min(entry).alias("_first"))
    later = starts.select("_key", "_in", F.lead("_first").over(Window.partitionBy("_key").orderBy("_in")).alias("_later"))
    return (
        rows.withColumn("_inside", inside)
        .join(later, (F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_in")))
        .withColumn(name, F.coalesce("_inside", "_later"))
        .drop("_bucket", "_inside", "_key", "_in", "_later")
    )
