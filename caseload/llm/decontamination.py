"""Benchmark questions inside a corpus, also when their names and numbers were changed.

Both sides are written as templates: numbers, units and names become typed placeholders and the
other words lose case and punctuation. Windows of template words meet in a hash join. A match
then needs consistent slots: what one value of the question became must be the same wherever
that value stands, and no two values may have become the same. Items too short for a window, or
made mostly of slots, are looked for as a whole.

Only DataFrame functions are used. The windows of the benchmark are broadcast in blocks of a
fixed size; a larger benchmark means more scans of the corpus, not a larger broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"

# Units of measure and currencies as written after a number.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "ft", "yards", "miles", "mile", "g", "kg", "mg", "grams",
    "pounds", "lb", "lbs", "ounces", "oz", "tons", "ml", "l", "liters", "litres", "gallons", "seconds", "second",
    "minutes", "minute", "hours", "hour", "days", "day", "weeks", "week", "months", "month", "years", "year",
    "dollars", "dollar", "cents", "euros", "euro", "percent", "mph", "kmh", "degrees", "watts", "volts",
)

# Marks that template words lose; the placeholders use none of them.
MARKS = ".,;:!?\"'()[]{}<>#*$%&|/\\-_=+~`^@€£¿¡«»„“”‘’–—…"

# A block holds this many windows at most, about 50 MB once broadcast.
BLOCK_WINDOWS = 500_000


def with_template(texts: DataFrame, window: int, slots: bool = True) -> DataFrame:
    """Replace ``text`` by its words (``raw``), the same words as a template, and the hashes of all windows.

    A name is a capitalised word that does not start a sentence. Marks that stand alone leave an
    empty template word, so both lists stay aligned. Each step is a column of its own, so that
    Spark computes it once. Without ``slots``, names, numbers and units stay as they are.
    """
    units = r"(?<=\u00011 ?)(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")(?![\p{L}\p{N}])"
    steps = {
        "text": F.trim(F.regexp_replace("text", BLANKS, " ")),
        "template": F.regexp_replace("text", r"\p{Lu}(?<=[^ .!?:;] .)[\p{Ll}'-]+", "\u00010"),
        "numbers": F.regexp_replace("template", r"[0-9]++(?:[.,:/][0-9]++)*+", "\u00011"),
        "measures": F.when(F.contains("numbers", F.lit("\u00011")), F.regexp_replace("numbers", units, "\u00012")).otherwise(
            F.col("numbers")
        ),
        "raw": F.split("text", " "),
        "words": F.split(F.translate(F.lower("measures"), MARKS, ""), " "),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
    }
    if not slots:
        steps |= {"template": F.col("text"), "numbers": F.col("text"), "measures": F.col("text")}
    for name, step in steps.items():
        texts = texts.withColumn(name, step)
    wide = 1
    while wide < window:  # hashes of ever wider windows, each made of two narrower ones that may overlap
        step = min(wide, window - wide)
        texts = texts.withColumn(
            "hashes", F.zip_with("hashes", F.slice("hashes", F.lit(step + 1), F.greatest(F.size("hashes"), F.lit(0))), lambda a, b: F.xxhash64(a, b))
        )
        wide += step
    full = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - window + 1, F.lit(0)))
    return texts.withColumn("hashes", full).drop("text", "template", "numbers", "measures").withColumnRenamed("words", "template")


def _consistent(ours: Column, theirs: Column, words: Column) -> Column:
    """Whether slot values of two windows map one to one."""
    slots = F.filter(F.arrays_zip(words.alias("t"), ours.alias("a"), theirs.alias("b")), lambda x: x["t"].contains("\u0001"))
    bare = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
    pairs = F.array_distinct(
        F.transform(
            slots, lambda x: F.struct(F.regexp_replace(x["a"], bare, "").alias("a"), F.regexp_replace(x["b"], bare, "").alias("b"))
        )
    )
    return (F.size(F.array_distinct(pairs["a"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["b"])) == F.size(pairs))


def _shared_text(docs: DataFrame, items: DataFrame, window: int, slots: bool, block_windows: int) -> DataFrame:
    """Documents that hold what ``items`` ask for, found by the hash of its first ``window`` words."""
    blocks = max(1, -(-items.count() // block_windows))
    # The outer form keeps Spark from testing the list in a filter that would compute it all again.
    texts = with_template(docs.filter("doc_id is not null").select("doc_id", "text"), window, slots)
    starts = texts.select("doc_id", "raw", "template", F.posexplode_outer("hashes").alias("start", "hash"))
    # Each match takes its own words along as it is found, so no text is shuffled, sorted or read again.
    ours, written = (F.slice(words, F.col("start") + 1, F.size("theirs")) for words in ("template", "raw"))
    found = []
    for number in range(blocks):
        block = items.filter(F.pmod("hash", F.lit(blocks)) == number) if blocks > 1 else items
        met = starts.join(F.broadcast(block), "hash")
        found.append(met.select("doc_id", "item_id", "at", "start", "theirs", "asked", ours.alias("ours"), written.alias("written")))
    matches = reduce(DataFrame.union, found).checkpoint()
    return (
        matches.filter((F.col("ours") == F.col("theirs")) & _consistent(F.col("written"), F.col("asked"), F.col("ours")))
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("at").alias("n_windows"), F.min("start").alias("first_word"))
    )


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, least_literal: int = 6, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """One row for each document and benchmark item that share text.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. The result has ``doc_id``, ``item_id``, ``n_windows`` (matching windows
    of the item) and ``first_word`` (where the first match starts, from 0). Windows count only if
    ``least_literal`` of their words are no placeholders. An item without such a window has one
    window, its whole text: it matches in the same words, and also under other names and numbers
    if the whole text has ``least_literal`` other words. Such items take at most two more scans for
    each power of two up to twice the window, however many there are. Null texts match nothing; repeated items are reported under
    each of their ids.
    """
    literal = F.size(F.filter("theirs", lambda w: (w != "") & ~w.contains("\u0001")))
    benchmark = benchmark.select("item_id", "text")
    items = (
        with_template(benchmark, window)
        .select("item_id", "raw", "template", F.posexplode_outer("hashes").alias("at", "hash"))
        .select("item_id", "at", "hash", F.slice("template", F.col("at") + 1, window).alias("theirs"), F.slice("raw", F.col("at") + 1, window).alias("asked"))
        .filter(literal >= least_literal)
    )
    found = _shared_text(docs, items, window, True, block_windows)
    size = F.size(F.split(F.trim(F.regexp_replace("text", BLANKS, " ")), " "))
    # A short item is found by its first 1, 2, 4, ... words, and then compared as a whole.
    start = F.least(F.pow(F.lit(2), F.floor(F.log2(size))), F.lit(2 * window)).cast("int")
    whole = (
        benchmark.filter(F.regexp_like("text", F.lit(r"[\p{L}\p{N}]")))
        .join(items.select("item_id").distinct(), "item_id", "left_anti")
        .withColumn("start", start)
        .checkpoint()
    )
    for row in whole.select("start").distinct().collect():
        for slots in (False, True):
            asked = with_template(whole.filter(F.col("start") == row.start), row.start, slots).select(
                "item_id", F.lit(0).alias("at"), F.get("hashes", F.lit(0)).alias("hash"), F.col("template").alias("theirs"), F.col("raw").alias("asked")
            )
            asked = asked.filter(literal >= least_literal) if slots else asked
            if not asked.isEmpty():
                found = found.union(_shared_text(docs, asked, row.start, slots, block_windows))
    return found.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.min("first_word").alias("first_word"))
