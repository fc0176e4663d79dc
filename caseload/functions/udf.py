"""User-supplied Python functions applied to a column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from caseload.functions._util import as_col


def map_column(
    c: Column | str,
    fn: Callable[[Any], Any],
    return_type: str = "string",
    fallback: Any = None,
) -> Column:
    """Apply a user's scalar Python function to every value of a column.

    Values travel to Python in Arrow batches (a pandas UDF), never row by row. A null
    arrives as ``None``. When ``fn`` raises on a value, that value gets ``fallback``, so
    one bad row cannot fail the job. Prefer built-in column functions where they can
    express the rule: this path leaves the JVM.
    """

    def safe(v):
        try:
            return fn(None if v is None or v is pd.NA or (isinstance(v, float) and v != v) else v)
        except Exception:
            return fallback

    @pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.astype(object).map(safe)

    return apply(as_col(c))
