"""Reports by street address: how addresses change between the periods, and how they are misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import address
from caseload.operators import add_counts
from caseload.plans import reference_sql as R
from caseload.sources import incident_reports


def address_reports(reports: DataFrame, name: str = "reports") -> DataFrame:
    """Distinct report numbers per ``address``; rows without one are left out."""
    rows = reports.select(address("location").alias("address"), "dr_no").filter("address is not null").distinct()
    return rows.groupBy("address").agg(F.count("*").alias(name))


def compare_addresses(early: DataFrame, late: DataFrame) -> DataFrame:
    """Reports of each address in two periods, and their shares of all reports of the period.

    An address that one period lacks counts 0 there; shares of a period without reports are 0.
    """
    counts = add_counts(address_reports(early, "early_reports"), address_reports(late, "late_reports"), ["address"], "early_reports", "late_reports")
    totals = counts.agg(F.sum("early_reports").alias("early"), F.sum("late_reports").alias("late"))

    def share(part: str, total: str):
        return F.coalesce(F.try_divide(F.col(part), F.col(total)), F.lit(0.0))

    return counts.crossJoin(F.broadcast(totals)).select(  # one row
        "address", "early_reports", "late_reports", share("early_reports", "early").alias("early_share"), share("late_reports", "late").alias("late_share")
    )


def address_changes_between_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per address in the earlier and the later period file, to see what is new, gone or growing."""
    reports = incident_reports(spark, tables_dir, columns=["dr_no", "location"])
    return compare_addresses(reports.filter("source = '2010s'"), reports.filter("source = '2020s'"))


def _shortened(word: str, most: int):
    """``word`` and everything left of it without up to ``most`` of its characters."""

    def without_one(w):
        return F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))

    level = every = F.array(F.col(word))
    for _ in range(most):
        level = F.array_distinct(F.flatten(F.transform(level, without_one)))
        every = F.concat(every, level)
    return F.array_distinct(every)


def _pieces(word: str, most: int):
    """Stretches of ``word``, one more than edits are allowed, each also taken a little further left and right.

    Edits can't touch all stretches, so two long words within ``most`` edits share one.
    """
    return F.array_distinct(F.array(*[
        F.concat(F.lit(f"{part}:"), F.substring(word, 1 + _PIECE * part + shift, _PIECE))
        for part in range(most + 1)
        for shift in (range(-most, most + 1) if part else (0,))
    ]))


# Characters of a stretch. Words too long to be shortened in every way are compared by stretches.
_PIECE = 7


def misspelled_pairs(counts: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of addresses that differ in one word, by at most ``max_edits`` characters.

    ``counts`` has ``address`` and ``reports``. The word must have four characters or more on both
    sides and no digit. ``likely_address`` is the one with more reports, or else the smaller text.

    Addresses meet if they are equal but for that word and the word shares a shortened form, so a
    common street name meets only words like it. Addresses alone in their surroundings meet none.
    """
    long_word = _PIECE * (max_edits + 1) + 2 * max_edits
    words = F.split("address", " ")
    around = F.concat_ws(" ", F.slice(F.col("words"), F.lit(1), F.col("at")), F.lit("*"), F.slice(F.col("words"), F.col("at") + 2, F.size("words")))
    places = (
        counts.select("address", "reports", words.alias("words"), F.posexplode(words).alias("at", "word"))
        .filter(F.length("word") >= 4)
        .filter(~F.col("word").rlike("[0-9]"))
        .select("address", "reports", "at", "word", around.alias("around"))
        .checkpoint()
    )
    shared = places.groupBy("at", "around").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    places = places.join(shared, ["at", "around"], "left_semi")
    short = places.filter(F.length("word") <= long_word).withColumn("form", F.explode(_shortened("word", max_edits)))
    long = places.filter(F.length("word") >= long_word - max_edits).withColumn("form", F.explode(_pieces("word", max_edits)))
    forms = short.union(long)
    a, b = forms.alias("a"), forms.alias("b")
    edits = F.levenshtein("a.word", "b.word", max_edits)
    before = (F.col("a.reports") > F.col("b.reports")) | ((F.col("a.reports") == F.col("b.reports")) & (F.col("a.address") < F.col("b.address")))
    return (
        a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("at", "around", "form")] + [before])
        .select(
            F.col("a.address").alias("likely_address"), F.col("b.address").alias("variant"), F.col("a.reports").alias("likely_reports"),
            F.col("b.reports").alias("variant_reports"), edits.alias("edits"),
        )
        .filter("edits >= 0")
        .distinct()
    )


def misspelled_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of addresses that are probably one address spelled in two ways."""
    return misspelled_pairs(address_reports(incident_reports(spark, tables_dir, columns=["dr_no", "location"])))


_ADDRESS = "nullif(upper(trim(regexp_replace(location, ' +', ' ', 'g'))), '')"
ADDRESS_CHANGES_BETWEEN_PERIODS_SQL = f"""
WITH counts AS (SELECT {_ADDRESS} AS address, count(DISTINCT dr_no) FILTER (source = '2010s') AS early,
                       count(DISTINCT dr_no) FILTER (source = '2020s') AS late
                FROM {R.reports('dr_no, location')} WHERE {_ADDRESS} IS NOT NULL GROUP BY ALL)
SELECT address, early, late, coalesce(early / nullif(sum(early) OVER (), 0), 0), coalesce(late / nullif(sum(late) OVER (), 0), 0)
FROM counts
"""
MISSPELLED_ADDRESSES_SQL = f"""
WITH counts AS (SELECT {_ADDRESS} AS address, count(DISTINCT dr_no) AS reports
                FROM {R.reports('dr_no, location')} WHERE {_ADDRESS} IS NOT NULL GROUP BY ALL),
     places AS (SELECT address, reports, string_split(address, ' ') AS words, unnest(range(1, len(words) + 1)) AS spot FROM counts),
     spots AS (SELECT address, reports, spot, words[spot] AS word, words[:spot - 1] AS head, words[spot + 1:] AS tail FROM places
               WHERE length(words[spot]) >= 4 AND NOT regexp_matches(words[spot], '[0-9]'))
SELECT a.address AS likely_address, b.address AS variant, a.reports AS likely_reports, b.reports AS variant_reports,
       CAST(levenshtein(a.word, b.word) AS INTEGER) AS edits
FROM spots a JOIN spots b ON a.spot = b.spot AND a.head = b.head AND a.tail = b.tail AND a.word <> b.word AND levenshtein(a.word, b.word) <= 2
 AND (a.reports > b.reports OR (a.reports = b.reports AND a.address < b.address))
"""
