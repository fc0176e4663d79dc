"""Labels and flags derived from typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions._util import as_col

# Victim age groups: an age below each bound gets the label at the same position;
# ages at or above the last bound get the final label.
AGE_GROUP_BOUNDS = (18, 25, 65)
AGE_GROUP_LABELS = ("Kids", "Young Adults", "Adults", "Elders")

# Case statuses that mean the investigation is still open (exact, case-sensitive text).
OPEN_STATUSES = ("UNK", "Invest Cont")


def bucket(
    c: Column | str,
    upper_bounds: Sequence[float],
    labels: Sequence[str],
    missing: str | None = None,
) -> Column:
    """Label numeric ranges: ``value < upper_bounds[i]`` gets ``labels[i]``, the rest the last label.

    A null value gets ``missing`` (null when ``missing`` is None).
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need exactly one more label than upper bounds")
    v = as_col(c)
    expr = F.when(v.isNull(), F.lit(missing))
    for bound, label in zip(upper_bounds, labels):
        expr = expr.when(v < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_group(age: Column | str, missing: str | None = "Unknown") -> Column:
    """Kids below 18 (zero and negatives too), Young Adults to 24, Adults to 64, Elders from 65."""
    return bucket(age, AGE_GROUP_BOUNDS, AGE_GROUP_LABELS, missing)


def is_closed(
    status: Column | str,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    empty_is_open: bool = False,
) -> Column:
    """True when a trimmed status is present and not an open status; never null.

    Empty text counts as closed unless ``empty_is_open``.
    """
    s = F.trim(as_col(status))
    closed = s.isNotNull() & ~s.isin(*open_statuses)
    if empty_is_open:
        closed = closed & (s != F.lit(""))
    return F.coalesce(closed, F.lit(False))


def percent(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` as a double, unrounded; 0 when the total is 0 or null."""
    p, t = as_col(part), as_col(total)
    return F.when(t > 0, p.cast("double") * 100.0 / t).otherwise(F.lit(0.0))
