"""Modus-operandi code reports: code tokens per report, their frequency and coverage.

Tokens are the blank-separated codes of ``mocodes``. Each token becomes one exploded row
that also marks whether it is the code's first occurrence in its list, so one
aggregation gives both citations and citing reports; the shuffle carries map-side
partial sums only, whatever share of all rows one code or precinct holds.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import tokens
from caseload.operators import top_k
from caseload.plans import reference_sql as R
from caseload.plans.stations import split_code_text
from caseload.sources import incident_reports, read_table

_READ = ["dr_no", "area_name", "mocodes"]
# Up to this many pairs of codes, about 50 MB, are broadcast.
_BROADCAST_PAIRS = 500_000


def code_mentions(reports: DataFrame, *keys) -> DataFrame:
    """One row per code token of each row, with ``first``: 1 on a code's first occurrence in its list.

    Summing rows gives citations; summing ``first`` gives the rows citing the code at
    least once. Plain explode and array lookups, so the stage stays in generated code.
    """
    t = tokens("mocodes")
    exploded = reports.select(*keys, t.alias("_t"), F.posexplode(t).alias("_pos", "mo_code"))
    first = (F.array_position("_t", F.col("mo_code")) == F.col("_pos") + 1).cast("int")
    return exploded.select(*keys, "mo_code", first.alias("first"))


def defined_codes(code_lines: DataFrame) -> DataFrame:
    """Distinct codes of the code list as split at the first space (the header's code included)."""
    return split_code_text(code_lines).select("mo_code").where(F.col("mo_code") != "").distinct()


def frequent_combinations(reports: DataFrame, min_share: float = 0.00005, least: int = 2) -> DataFrame:
    """Sets of two or more codes that at least ``least`` reports and ``min_share`` of them cite together.

    ``mo_codes`` lists a set in ascending order, ``reports`` counts the report numbers whose codes,
    over all their rows, include it, and ``share`` is taken of all reports with a code. Pairs are
    counted first. A larger set holds only frequent pairs, so frequent-pattern growth looks for it
    among the codes that each report has in at least two of them.
    """
    cited = reports.select("dr_no", F.explode(tokens("mocodes")).alias("code"))
    lists = cited.groupBy("dr_no").agg(F.array_sort(F.collect_set("code")).alias("items")).checkpoint()  # as long as the code list at most
    total = lists.count()
    needed = max(least, math.ceil(min_share * total))
    if needed > least and (needed - 1) / total >= min_share:  # rounding
        needed -= 1
    one = lists.select("dr_no", "items", F.posexplode("items").alias("at", "a"))
    cited_pairs = one.select("dr_no", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    pairs = cited_pairs.groupBy("a", "b").agg(F.count("*").alias("freq")).filter(F.col("freq") >= needed).checkpoint()
    frequent = pairs.select("a", "b")
    if pairs.count() <= _BROADCAST_PAIRS:
        frequent = F.broadcast(frequent)
    shared = cited_pairs.join(frequent, ["a", "b"]).select("dr_no", F.explode(F.array("a", "b")).alias("code"))
    left = (
        shared.groupBy("dr_no", "code").agg(F.count("*").alias("n")).filter("n > 1")
        .groupBy("dr_no").agg(F.collect_list("code").alias("items")).filter(F.size("items") > 2)
        .checkpoint()
    )
    found = pairs.select(F.array("a", "b").alias("items"), "freq")
    n = left.count()
    if n >= needed:
        larger = FPGrowth(minSupport=(needed - 0.5) / n).fit(left).freqItemsets
        found = found.union(larger.filter((F.size("items") > 2) & (F.col("freq") >= needed)))
    return found.select(F.array_join(F.array_sort("items"), " ").alias("mo_codes"), F.col("freq").alias("reports"), (F.col("freq") / total).alias("share"))


def frequent_mo_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that reports often cite together, to recognise typical ways of offending."""
    return frequent_combinations(incident_reports(spark, tables_dir, columns=["dr_no", "mocodes"]))


def report_mo_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code token of each report's list, with its 1-based position."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    return reports.select("dr_no", F.posexplode(tokens("mocodes")).alias("_p", "mo_code")).select(
        "dr_no", (F.col("_p") + 1).cast("int").alias("position"), "mo_code"
    )


def mo_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations and citing reports per code token, and whether the code list defines it."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    freq = code_mentions(reports).groupBy("mo_code").agg(
        F.count(F.lit(1)).alias("citations"), F.sum("first").cast("bigint").alias("reports")
    )
    known = defined_codes(read_table(spark, tables_dir, "mo_code_lines")).withColumn("known", F.lit(True))
    return (
        freq.join(known, on="mo_code", how="left")
        .select("mo_code", "citations", "reports", F.coalesce("known", F.lit(False)).alias("known"))
        .orderBy(F.col("citations").desc(), F.col("mo_code").asc())
    )


def unknown_mo_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code tokens cited in reports that the code list does not define, with their citations."""
    reports = incident_reports(spark, tables_dir, columns=_READ)
    freq = code_mentions(reports).groupBy("mo_code").agg(F.count(F.lit(1)).alias("citations"))
    return freq.join(defined_codes(read_table(spark, tables_dir, "mo_code_lines")), on="mo_code", how="left_anti")


def top_mo_codes_per_precinct(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most cited codes in each trimmed precinct, ties kept."""
    reports = incident_reports(spark, tables_dir, columns=_READ).withColumn("precinct", F.trim("area_name"))
    counts = code_mentions(reports, "precinct").groupBy("precinct", "mo_code").agg(
        F.count(F.lit(1)).alias("citations")
    )
    return top_k(counts, ["precinct"], [F.col("citations").desc()], k, ties=True).select(
        "precinct", "mo_code", "citations", F.col("rank").cast("int")
    )


def approx_distinct_mo_codes_by_precinct(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact citations and an approximate count of distinct codes (HyperLogLog++) per precinct."""
    reports = incident_reports(spark, tables_dir, columns=_READ).withColumn("precinct", F.trim("area_name"))
    mentions = code_mentions(reports, "precinct")
    return mentions.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("citations"),
        F.approx_count_distinct("mo_code", rsd).cast("bigint").alias("distinct_codes"),
    )


_ROWS = R.reports("dr_no, area_name, mocodes")
_TOKENS = f"(SELECT dr_no, trim(area_name) AS precinct, unnest({R.tokens('mocodes')}) AS mo_code FROM {_ROWS})"
_DEFINED = f"(SELECT DISTINCT {R.code_part('value')} AS mo_code FROM mo_code_lines)"
REPORT_MO_CODES_SQL = (
    f"SELECT dr_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS mo_code "
    f"FROM (SELECT dr_no, {R.tokens('mocodes')} AS t FROM {_ROWS})"
)
MO_CODE_FREQUENCY_SQL = (
    "SELECT f.mo_code, f.citations, f.reports, d.mo_code IS NOT NULL AS known FROM "
    "(SELECT mo_code, count(*) AS citations, count(DISTINCT rid) AS reports FROM "
    f"(SELECT rid, unnest({R.tokens('mocodes')}) AS mo_code FROM (SELECT row_number() OVER () AS rid, * FROM {_ROWS})) "
    f"GROUP BY ALL) f LEFT JOIN {_DEFINED} d ON f.mo_code = d.mo_code ORDER BY citations DESC, f.mo_code"
)
UNKNOWN_MO_CODES_SQL = (
    f"SELECT mo_code, count(*) AS citations FROM {_TOKENS} WHERE mo_code NOT IN (SELECT mo_code FROM {_DEFINED} "
    "WHERE mo_code IS NOT NULL) GROUP BY ALL"
)
TOP_MO_CODES_PER_PRECINCT_SQL = (
    "SELECT precinct, mo_code, citations, rank FROM (SELECT precinct, mo_code, citations, CAST(rank() OVER "
    "(PARTITION BY precinct ORDER BY citations DESC) AS INTEGER) AS rank FROM (SELECT precinct, mo_code, "
    f"count(*) AS citations FROM {_TOKENS} GROUP BY ALL)) WHERE rank <= 3"
)
