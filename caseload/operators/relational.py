"""Grouping, merging and ranking operators.

All aggregations here are algebraic (count, sum, min, max), so Spark combines them on the
map side before the shuffle; a key holding a large share of the rows costs one partial
row per input partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.sources.tables import stack

# Input partitions merge their sorted lists in this many bundles.
_BUNDLES = 256


def flag_totals(
    df: DataFrame,
    keys: Sequence[str],
    flag: Column,
    total_name: str = "total_cases",
    flagged_name: str = "flagged_cases",
) -> DataFrame:
    """Total rows and rows where ``flag`` is true, per key; null keys form their own groups."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total_name),
        F.sum(F.when(flag, 1).otherwise(0)).cast("bigint").alias(flagged_name),
    )


def merge_partials(dfs: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Merge additive partial aggregates whose keys may overlap: union, then sum per key."""
    return stack([d.select(*keys, *measures) for d in dfs]).groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in measures]
    )


def add_counts(left: DataFrame, right: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Put two count tables side by side; a key or measure that one side lacks counts 0 there.

    A measure that both sides have is added up. Expressed as union-then-sum, which gives the
    full-outer-join-with-zero-fill answer without a join.
    """
    filled = [
        side.select(*keys, *[F.col(m) if m in side.columns else F.lit(0).cast("bigint").alias(m) for m in measures])
        for side in (left, right)
    ]
    return merge_partials(filled, keys, measures)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    ties: bool = True,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``.

    With ``ties`` equal rows share a rank (1, 2, 2, 4) and all rows of rank <= k are kept,
    which can exceed k. Without ties rows are numbered 1..k; make ``order`` total for a
    deterministic cut. Spark plans this with a group limit on both sides of the shuffle,
    so at most about k rows per group and input partition are moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_name, fn.over(w)).where(F.col(rank_name) <= k)


def sorted_lists(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, columns: Sequence[str], name: str = "entries"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` as one array of structs of ``columns``, in that order.

    Holds the rows that :func:`top_k` keeps without ties. Lists are merged in steps: every input
    partition keeps ``k`` rows of a group, bundles of partitions merge theirs, and only what is
    left of these meets in one task. So no task sees a group whole, however large it is.
    """
    bundle = F.pmod(F.spark_partition_id(), F.lit(_BUNDLES))
    part = top_k(df.withColumn("_bundle", bundle), [*keys, "_bundle"], order, k, ties=False, rank_name="_place")
    first = top_k(part.drop("_bundle", "_place"), keys, order, k, ties=False, rank_name="_place")
    entries = F.array_sort(F.collect_list(F.struct("_place", F.struct(*columns).alias("entry"))))
    return first.groupBy(*keys).agg(entries["entry"].alias(name))


def flatten_lists(lists: DataFrame, keys: Sequence[str], name: str = "entries", place: str = "place") -> DataFrame:
    """One row per entry of each list, numbered from 1; the opposite of :func:`sorted_lists`.

    Empty and null lists give no rows.
    """
    return lists.select(*keys, F.posexplode(name).alias("_at", "_entry")).select(
        *keys, (F.col("_at") + 1).alias(place), "_entry.*"
    )


__all__ = [
    "add_counts",
    "flag_totals",
    "flatten_lists",
    "merge_partials",
    "sorted_lists",
    "stack",
    "top_k",
]
