"""Stored tables: loading, name cleaning, trimming and writing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The two period files of incident reports and the source label each one carries.
PERIOD_TABLES = {"2010s": "incidents_2010s", "2020s": "incidents_2020s"}

# Declared schema of a stored incident table: the report number as bigint, all else text.
INCIDENT_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "crm_cd", "crm_cd_desc",
    "mocodes", "vict_age", "vict_sex", "vict_descent", "premis_desc", "weapon_used_cd", "weapon_desc", "status",
    "status_desc", "location", "cross_street", "lat", "lon",
)
INCIDENT_SCHEMA = StructType(
    [StructField(c, LongType() if c == "dr_no" else StringType(), True) for c in INCIDENT_COLUMNS]
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base`` (as ``<base>/<name>.parquet``)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, base: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as the Parquet table ``name`` under ``base``, replacing earlier output.

    Returns the table path. This runs a Spark job.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    df.write.mode(mode).parquet(path)
    return path


def clean_names(df: DataFrame) -> DataFrame:
    """Strip outer blanks from every column name; two names that become equal are an error."""
    names = [c.strip() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def trim_values(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces of every text column in one projection.

    Tabs and inner blanks stay, null stays null and non-text columns are unchanged.
    """
    return df.select(
        *[
            F.trim(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def select_or_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``schema``'s columns in order, reading a column the table lacks as typed null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; a missing column is an error."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def incident_reports(
    spark: SparkSession,
    base: str,
    periods: Mapping[str, str] = PERIOD_TABLES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Both period tables combined by column name, each row tagged with its ``source`` period.

    ``columns`` restricts the projection so only the needed columns are read from Parquet.
    A column that one file lacks is null for its rows; one that all files lack is an error.
    """
    parts = []
    for source, table in periods.items():
        df = read_table(spark, base, table)
        if columns is not None:
            df = df.select(*[c for c in columns if c in df.columns])
        parts.append(df.withColumn("source", F.lit(source)))
    reports = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return reports if columns is None else reports.select(*columns, "source")
