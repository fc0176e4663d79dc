"""Column expressions: pure ``Column -> Column`` helpers that stay inside Spark's codegen."""

from caseload.functions.geo import haversine_km, is_located
from caseload.functions.labels import (
    AGE_GROUP_BOUNDS,
    AGE_GROUP_LABELS,
    OPEN_STATUSES,
    age_group,
    is_closed,
    percent,
)
from caseload.functions.parse import (
    cast_columns,
    event_timestamp,
    event_year,
    money,
    number,
    whole_number,
)
from caseload.functions.udf import map_column
from caseload.functions.text import (
    address,
    code_part,
    description_part,
    has_phrase,
    has_word,
    normalize_blanks,
    tokens,
    trimmed,
)

__all__ = [
    "AGE_GROUP_BOUNDS",
    "AGE_GROUP_LABELS",
    "OPEN_STATUSES",
    "address",
    "age_group",
    "cast_columns",
    "code_part",
    "description_part",
    "event_timestamp",
    "event_year",
    "has_phrase",
    "has_word",
    "haversine_km",
    "is_closed",
    "is_located",
    "map_column",
    "money",
    "normalize_blanks",
    "number",
    "percent",
    "tokens",
    "trimmed",
    "whole_number",
]
