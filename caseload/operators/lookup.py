"""Lookups against small tables, used only after their size is checked.

Three sizes, three plans, all giving the same answer:

* up to ``max_inline_values`` distinct values (a code list) are fetched once, bounded,
  and written into the plan as a constant array: the large side is filtered where it
  lies, in generated code, with no join at all;
* up to ``max_broadcast_rows`` values are folded into one row holding an array and that
  row is broadcast to every task;
* above that the operators switch to a shuffle join on distinct tokens.

No plan shuffles the large side by a lookup key, so a hot key cannot create a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup folded into one broadcast row. An array of this many short strings or
# small structs is a few MB, well below Spark's broadcast limits.
DEFAULT_MAX_BROADCAST_ROWS = 100_000
# Largest lookup written into the plan as a constant array (fetched to the driver once).
DEFAULT_MAX_INLINE_VALUES = 10_000


def small_values(df: DataFrame, column: str, limit: int) -> list | None:
    """The values of ``column`` when ``df`` has at most ``limit`` rows, else None.

    At most ``limit + 1`` rows reach the driver, so the fetch is bounded whatever the
    table's size.
    """
    rows = df.select(column).limit(limit + 1).collect()
    return None if len(rows) > limit else [r[0] for r in rows]


def bounded_row_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, or ``limit + 1`` if it has more rows; stops early on big tables."""
    return df.limit(limit + 1).count()


def lookup_array(values: DataFrame, column: Column, name: str, distinct: bool = False) -> DataFrame:
    """Fold the rows of a small table into one row holding the array ``name``."""
    agg = F.collect_set(column) if distinct else F.collect_list(column)
    return values.agg(F.coalesce(agg, F.array()).alias(name))


def _lookup_values(lookup: DataFrame, key: str) -> DataFrame:
    """Distinct non-null, non-empty values of ``lookup[key]`` as ``_code``."""
    return (
        lookup.select(F.col(key).alias("_code"))
        .where(F.col("_code").isNotNull() & (F.col("_code") != ""))
        .distinct()
    )


def _overlaps_constant(tokens: Column, values: list) -> Column:
    """True when the token list shares a value with the constant ``values``; never null."""
    if not values:
        return F.lit(False)
    constant = F.array(*[F.lit(v) for v in sorted(values)])
    return F.coalesce(F.arrays_overlap(tokens, constant), F.lit(False))


def semi_join_tokens(
    df: DataFrame,
    tokens: Column,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_inline_values: int = DEFAULT_MAX_INLINE_VALUES,
) -> DataFrame:
    """Keep each row of ``df``, once, when any token of its list is a value of ``lookup[key]``.

    Null and empty lookup values are ignored; an empty lookup keeps no rows. Rows with a
    null list are dropped.
    """
    values = _lookup_values(lookup, key)
    inline = small_values(values, "_code", max_inline_values)
    if inline is not None:
        return df.where(_overlaps_constant(tokens, inline))
    if bounded_row_count(values, max_broadcast_rows) <= max_broadcast_rows:
        codes = lookup_array(values, F.col("_code"), "_codes")
        return (
            df.crossJoin(F.broadcast(codes))
            .where(F.coalesce(F.arrays_overlap(tokens, F.col("_codes")), F.lit(False)))
            .drop("_codes")
        )
    # Large lookup: pin a row id with a reliable checkpoint so both uses of it agree,
    # join distinct tokens to the codes by shuffle, then keep the matching ids.
    with_id = df.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    hits = (
        with_id.select("_row_id", F.explode(F.array_distinct(tokens)).alias("_code"))
        .join(values, on="_code", how="left_semi")
        .select("_row_id")
        .distinct()
    )
    return with_id.join(hits, on="_row_id", how="left_semi").drop("_row_id")


def flag_tokens(
    df: DataFrame,
    tokens: Column,
    lookup: DataFrame,
    key: str,
    name: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_inline_values: int = DEFAULT_MAX_INLINE_VALUES,
) -> DataFrame:
    """Add the boolean column ``name``: true when any token of the row's list is a value of ``lookup[key]``.

    Every row is kept (a null list gives false). Null and empty lookup values are ignored.
    """
    values = _lookup_values(lookup, key)
    inline = small_values(values, "_code", max_inline_values)
    if inline is not None:
        return df.withColumn(name, _overlaps_constant(tokens, inline))
    if bounded_row_count(values, max_broadcast_rows) <= max_broadcast_rows:
        codes = lookup_array(values, F.col("_code"), "_codes")
        return (
            df.crossJoin(F.broadcast(codes))
            .withColumn(name, F.coalesce(F.arrays_overlap(tokens, F.col("_codes")), F.lit(False)))
            .drop("_codes")
        )
    with_id = df.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    hits = (
        with_id.select("_row_id", F.explode(F.array_distinct(tokens)).alias("_code"))
        .join(values, on="_code", how="left_semi")
        .select("_row_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        with_id.join(hits, on="_row_id", how="left")
        .withColumn(name, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_row_id", "_hit")
    )
