"""Delimited text: CSV files and tables of raw CSV lines.

Lines are parsed with Spark's own CSV parser (``from_csv``), which honours double quotes:
a quoted field may hold the separator, and a doubled quote inside it is one quote. An
empty field is null.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    infer: bool = False,
    schema=None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a delimited file. Columns are text unless ``infer`` or a ``schema`` is given.

    Reading as text keeps leading zeros and written number forms; padding is kept too, so
    trim with :func:`caseload.sources.trim_values` when it is not wanted. ``multi_line`` allows
    line breaks inside quoted values; each file is then read by one task.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one row per line in a ``value`` column."""
    return spark.read.text(path)


def first_line(lines: DataFrame, column: str = "value") -> str | None:
    """The first line of a line table (its header); one value goes to the driver."""
    row = lines.select(column).limit(1).collect()
    return row[0][0] if row else None


def drop_header_lines(lines: DataFrame, header: str | None = None, column: str = "value") -> DataFrame:
    """Drop every line equal to the header, wherever it recurs. The header defaults to the first line."""
    if header is None:
        header = first_line(lines, column)
    if header is None:
        return lines
    return lines.where(F.col(column) != F.lit(header))


def split_header(header: str, sep: str = ",") -> list[str]:
    """Field names of one header line, parsed with the same quoting rules as the data."""
    return next(csv.reader([header], delimiter=sep, quotechar='"', doublequote=True))


def parse_csv_lines(lines: DataFrame, names: Sequence[str], sep: str = ",", column: str = "value") -> DataFrame:
    """Parse each line into text fields named ``names`` by position.

    Missing trailing fields are null; extra fields are ignored.
    """
    ddl = ", ".join(f"`f{i}` STRING" for i in range(len(names)))
    options = dict(_CSV_OPTIONS, sep=sep)
    parsed = F.from_csv(F.col(column), ddl, options).alias("_row")
    return lines.select(parsed).select(*[F.col(f"_row.f{i}").alias(name) for i, name in enumerate(names)])


def pick_fields(
    lines: DataFrame,
    positions: Sequence[int],
    names: Sequence[str],
    sep: str = ",",
    column: str = "value",
) -> DataFrame:
    """Take fields by position (counting from 0) from each CSV line, as text."""
    width = max(positions) + 1
    placeholder = [f"_p{i}" for i in range(width)]
    parsed = parse_csv_lines(lines, placeholder, sep=sep, column=column)
    return parsed.select(*[F.col(f"_p{p}").alias(n) for p, n in zip(positions, names)])


def _holds_field(line: Column, name: str, sep: str) -> Column:
    """True when ``name`` is one whole field of the line, bare or in double quotes."""
    conds = []
    for form in (name, '"' + name.replace('"', '""') + '"'):
        conds += [
            line == F.lit(form),
            line.startswith(form + sep),
            line.endswith(sep + form),
            line.contains(sep + form + sep),
        ]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def find_header(lines: DataFrame, names: Sequence[str], sep: str = ",", column: str = "value") -> str:
    """The header line: the first line when it holds every name in ``names``, else the line that does.

    A file whose rows were reordered may not start with its header; the header is then
    the one distinct line holding every wanted name as a whole field. The test runs in
    Spark over all lines; at most two distinct matches reach the driver, enough to tell
    one header from an ambiguous file.
    """
    first = first_line(lines, column)
    if first is None:
        raise ValueError("no header line")
    if set(names) <= set(split_header(first, sep)):
        return first
    if not names:
        return first
    line = F.col(column)
    cond = _holds_field(line, names[0], sep)
    for n in names[1:]:
        cond = cond & _holds_field(line, n, sep)
    found = [r[0] for r in lines.where(cond).select(column).distinct().limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"expected one header line holding columns {list(names)}, found {len(found)}")
    return found[0]


def table_from_csv_lines(
    lines: DataFrame,
    columns: dict[str, str] | None = None,
    sep: str = ",",
    column: str = "value",
) -> DataFrame:
    """Turn a table of raw CSV lines into a table of text columns found by header name.

    The header is the first line (see :func:`find_header` for files that do not start
    with it) and every copy of it is dropped, wherever it recurs. ``columns`` maps header
    names to output names (all header columns, names unchanged, when omitted).
    """
    header = find_header(lines, list(columns or {}), sep, column)
    names = split_header(header, sep)
    body = drop_header_lines(lines, header, column)
    wanted = columns or {n: n for n in names}
    missing = [h for h in wanted if h not in names]
    if missing:
        raise ValueError(f"header lacks columns {missing}")
    positions = [names.index(h) for h in wanted]
    return pick_fields(body, positions, list(wanted.values()), sep=sep, column=column)
