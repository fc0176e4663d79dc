"""Income per person by ZIP code, from the stored tables or straight from raw CSV lines.

Median income (money text) is divided by the average household size after both are
parsed null-safely. Census and income rows pair up by equal ZIP-code text; repeated ZIP
codes multiply rows, as an inner equi-join does. Spark picks the join strategy at run
time (adaptive execution broadcasts a side that turns out small and splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseload.functions import money, number
from caseload.plans import reference_sql as R
from caseload.sources import drop_header_lines, pick_fields, read_table, table_from_csv_lines

# Header names of the raw CSV files and the column names they map to.
CENSUS_CSV_COLUMNS = {"Zip Code": "zip_code", "Average Household Size": "average_household_size"}
CENSUS_HEADER = (
    "Zip Code,Total Population,Median Age,Total Males,Total Females,Total Households,Average Household Size"
)
INCOME_CSV_COLUMNS = {"Zip Code": "zip_code", "Estimated Median Income": "median_income"}


def income_per_person_of(census: DataFrame, income: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """``zip_code, income_per_person`` for every census/income row pair with equal ZIP code.

    The ratio is null when either value fails to parse or the size is 0. With
    ``drop_invalid`` rows whose value does not parse are dropped before matching.
    """
    sizes = census.select("zip_code", number("average_household_size").alias("_size"))
    incomes = income.select("zip_code", money("median_income").alias("_income"))
    if drop_invalid:
        sizes = sizes.where(F.col("_size").isNotNull())
        incomes = incomes.where(F.col("_income").isNotNull())
    sizes = sizes.where(F.col("zip_code").isNotNull())
    incomes = incomes.where(F.col("zip_code").isNotNull())
    joined = sizes.join(incomes, on="zip_code", how="inner")
    return joined.select("zip_code", F.try_divide(F.col("_income"), F.col("_size")).alias("income_per_person"))


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "census_by_zip"), read_table(spark, tables_dir, "income_by_zip")


def income_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median income divided by average household size for every ZIP code in both tables."""
    return income_per_person_of(*_tables(spark, tables_dir))


def income_per_person_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As income_per_person, dropping rows whose income or size does not parse before matching."""
    return income_per_person_of(*_tables(spark, tables_dir), drop_invalid=True)


def income_per_person_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """income_per_person computed from the raw CSV lines (quote-aware, columns found by header name)."""
    census = table_from_csv_lines(read_table(spark, tables_dir, "census_lines"), CENSUS_CSV_COLUMNS)
    income = table_from_csv_lines(read_table(spark, tables_dir, "income_lines"), INCOME_CSV_COLUMNS)
    return income_per_person_of(census, income)


def first_zip_results(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` income-per-person rows in ZIP-code order (a bounded top-n, not a full sort)."""
    return (
        income_per_person(spark, tables_dir)
        .orderBy(F.col("zip_code").asc(), F.col("income_per_person").asc_nulls_first())
        .limit(n)
    )


def top_income_per_person_zips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ZIP codes with the k highest income per person, ties at the cut all kept."""
    # Spark keeps only rows that can still make the cut before it gathers them for the ranking.
    place = F.rank().over(Window.orderBy(F.col("income_per_person").desc()))
    known = income_per_person(spark, tables_dir).where(F.col("income_per_person").isNotNull())
    ranked = known.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("zip_code", "income_per_person", "rank").orderBy(
        F.col("income_per_person").desc(), F.col("zip_code").asc()
    )


def approx_income_per_person_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles 1..9 of the non-null income-per-person values (rank error ~ n / accuracy)."""
    values = income_per_person(spark, tables_dir).where(F.col("income_per_person").isNotNull())
    qs = [d / 10 for d in range(1, 10)]
    sketch = values.agg(F.percentile_approx("income_per_person", qs, accuracy).alias("_q"))
    return sketch.where(F.col("_q").isNotNull()).select(F.posexplode("_q").alias("_pos", "value")).select(
        (F.col("_pos") + 1).cast("int").alias("decile"), "value"
    )


def census_fields_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ZIP code (field 0) and household size (field 6) from each raw CSV line.

    Header lines are known by their text, so neither the order of the lines nor how they are
    spread over files matters.
    """
    lines = drop_header_lines(read_table(spark, tables_dir, "census_lines"), CENSUS_HEADER)
    return pick_fields(lines, [0, 6], ["zip_code", "household_size"])


def zip_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP codes missing from one table or repeated within one, with their row counts in each."""
    census, income = _tables(spark, tables_dir)
    marks = census.select("zip_code", F.lit(1).alias("c"), F.lit(0).alias("i")).unionByName(
        income.select("zip_code", F.lit(0).alias("c"), F.lit(1).alias("i"))
    )
    counts = marks.groupBy("zip_code").agg(
        F.sum("c").cast("bigint").alias("census_rows"), F.sum("i").cast("bigint").alias("income_rows")
    )
    return counts.where(~((F.col("census_rows") == 1) & (F.col("income_rows") == 1)))


_PAIRS = (
    f"(SELECT c.zip_code, {R.money('i.median_income')} AS income, {R.number('c.average_household_size')} AS size "
    "FROM census_by_zip c JOIN income_by_zip i ON c.zip_code = i.zip_code)"
)
INCOME_PER_PERSON_SQL = f"SELECT zip_code, income / nullif(size, 0) AS income_per_person FROM {_PAIRS}"
INCOME_PER_PERSON_VALID_SQL = (
    f"SELECT zip_code, income / nullif(size, 0) AS income_per_person FROM {_PAIRS} "
    "WHERE income IS NOT NULL AND size IS NOT NULL"
)
FIRST_ZIP_RESULTS_SQL = f"{INCOME_PER_PERSON_SQL} ORDER BY zip_code, income_per_person NULLS FIRST LIMIT 10"
TOP_INCOME_PER_PERSON_ZIPS_SQL = (
    "SELECT zip_code, income_per_person, rank FROM (SELECT *, CAST(rank() OVER (ORDER BY income_per_person DESC) "
    f"AS INTEGER) AS rank FROM ({INCOME_PER_PERSON_SQL}) WHERE income_per_person IS NOT NULL) WHERE rank <= 10 "
    "ORDER BY income_per_person DESC, zip_code"
)
ZIP_JOIN_COVERAGE_SQL = (
    "SELECT zip_code, coalesce(c.n, 0) AS census_rows, coalesce(i.n, 0) AS income_rows FROM "
    "(SELECT zip_code, count(*) AS n FROM census_by_zip GROUP BY ALL) c FULL JOIN "
    "(SELECT zip_code, count(*) AS n FROM income_by_zip GROUP BY ALL) i USING (zip_code) "
    "WHERE NOT (coalesce(c.n, 0) = 1 AND coalesce(i.n, 0) = 1)"
)
# The raw lines encode the same rows as the stored tables, so the CSV route must agree
# with the table route.
INCOME_PER_PERSON_CSV_SQL = INCOME_PER_PERSON_SQL
CENSUS_FIELDS_BY_POSITION_SQL = (
    "SELECT nullif(zip_code, '') AS zip_code, nullif(average_household_size, '') AS household_size FROM census_by_zip"
)
