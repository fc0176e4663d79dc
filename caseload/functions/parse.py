"""Parsers from stored text to typed values.

All parsers are null-safe under ANSI mode: text that does not parse becomes null instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions._util import as_col

# Timestamp layout of the incident files: two-digit month and day, 12-hour clock with AM/PM.
_EVENT_SHAPE = r"(?i)^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M$"
# Bare dates accepted by the lenient reading: one- or two-digit month and day, four-digit year.
_BARE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_PADDED_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_WHOLE_NUMBER_SHAPE = r"^[+-]?[0-9]+$"
_NUMBER_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _finite(text: Column) -> Column:
    # A cast alone would also take NaN, Infinity and a trailing type letter as numbers.
    value = F.when(text.rlike(_NUMBER_SHAPE), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(c: Column | str, type_: str = "int") -> Column:
    """An optionally signed whole number, outer blanks ignored; anything else (24.5, X) is null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(_WHOLE_NUMBER_SHAPE), t.try_cast(type_))


def number(c: Column | str) -> Column:
    """A double from text, outer blanks ignored; text that is not a finite number is null."""
    return _finite(F.trim(as_col(c)))


def money(c: Column | str) -> Column:
    """Money text such as ``$52,312`` as a double: every '$' and ',' removed, then read as a number."""
    return _finite(F.trim(F.translate(as_col(c), "$,", "")))


def _calendar(date: Column, hour: Column, minute: Column, second: Column) -> Column:
    # Built from its parts: parsing to an instant first would shift times that the session's zone skips.
    month, day, year = (F.get(F.split(date, "/"), F.lit(i)).try_cast("int") for i in range(3))
    return F.when(year > 0, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def event_timestamp(c: Column | str, lenient: bool = False, first_token: bool = False) -> Column:
    """Read a report timestamp as a calendar value without zone (``timestamp_ntz``).

    Strict reading takes only ``MM/dd/yyyy hh:mm:ss AM/PM``. With ``lenient`` a value that
    fails is read again as a bare date at midnight: the whole text as ``MM/dd/yyyy`` by
    default, or, with ``first_token``, its first blank-separated token with one- or
    two-digit month and day. Impossible dates such as 02/30 are null either way.
    """
    t = F.trim(as_col(c))

    def part(start: int) -> Column:
        return F.substring(t, start, 2).try_cast("int")

    hour = part(12) % 12 + F.when(F.upper(F.substring(t, 21, 1)) == "P", 12).otherwise(0)
    strict = F.when(t.rlike(_EVENT_SHAPE), _calendar(F.substring(t, 1, 10), hour, part(15), part(18)))
    if not lenient:
        return strict
    if first_token:
        head = F.split(t, " ").getItem(0)
        shape = _BARE_DATE_SHAPE
    else:
        head = t
        shape = _PADDED_DATE_SHAPE
    bare = F.when(head.rlike(shape), _calendar(head, F.lit(0), F.lit(0), F.lit(0)))
    return F.coalesce(strict, bare)


def event_year(c: Column | str, lenient: bool = False) -> Column:
    """Calendar year of a report timestamp (see :func:`event_timestamp`), or null.

    ``lenient`` falls back to the first blank-separated token read as month/day/year.
    """
    return F.year(event_timestamp(c, lenient=lenient, first_token=True))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to the given types in one projection; text that does not parse is null.

    Integer types accept only optionally signed whole numbers (``24.5`` is null rather
    than truncated); other types use Spark's ``try_cast``. Outer blanks are ignored.
    Columns not named in ``types`` are kept as they are.
    """
    integer = {"int", "integer", "bigint", "long", "smallint", "tinyint"}

    def cast(name: str, type_: str) -> Column:
        if type_.lower() in integer:
            return whole_number(name, type_)
        return F.trim(F.col(f"`{name}`")).try_cast(type_)

    return df.select(
        *[cast(c, types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns]
    )
