"""Personal data in texts, and the terms that would give it away.

Addresses and numbers are found by pattern and checked: e-mail and IP addresses, payment cards
and phone numbers. Removing them is not enough where a text goes on to say who is meant, so the
corpus tells which terms reveal a protected value. A name, office or nickname that shares its
sentence with one value in several places, and is hardly in any document without it, narrows its
reader down to that value. Such terms are removed wherever they stand, also in other documents.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Patterns in the order that settles ties. Possessive quantifiers match what plain ones would,
# without the recursion that long digit runs would need; \G lets a match start right after
# another, and the lookbehind skips starts that failed further left.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = (*PATTERNS, TERM)

# Terms broadcast at once, about 50 MB. More terms mean more scans of the texts, not a larger broadcast.
BLOCK_TERMS = 500_000

# Words that can be terms: letters, with single marks between them, and no part of an address or number.
_BEFORE_WORD = r"(?<![\p{L}\p{N}@._%+'-])"
_AFTER_WORD = r"(?![\p{L}\p{N}@_%+]|['.-]\p{L})"
WORD = _BEFORE_WORD + r"\p{L}++(?:['-]\p{L}++)*+" + _AFTER_WORD


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int"), F.lit(0)) <= 255
        )
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _placed(parts: DataFrame) -> DataFrame:
    """Position of each match of each row, from the lengths of the text between matches.

    ``parts`` has one row per match and its ``gap`` before it, numbered by ``at``; the gap after the
    last match has no ``value``. Only matches are shuffled, never whole texts.
    """
    order = Window.partitionBy("doc_id", "copy", "kind").orderBy("at")
    stop = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    return parts.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("value"))


def _parts(pattern) -> Column:
    return F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("value"))


def find_values(docs: DataFrame) -> DataFrame:
    """One row per value: ``doc_id``, ``kind``, ``start``, ``stop`` (code points), ``value`` and the sentence around it."""
    docs = docs.withColumn("copy", F.monotonically_increasing_id())  # repeated rows are summed up apart
    sentences = F.regexp_replace("part.gap", r"[.!?]\s", "\n")
    found = []
    for kind, pattern in PATTERNS.items():
        found.append(
            docs.filter(F.regexp_like("text", F.lit("@" if kind == "email" else r"[0-9]")))
            .select("doc_id", "copy", F.lit(kind).alias("kind"), F.posexplode_outer(_parts(F.lit(pattern))).alias("at", "part"))
            .select("doc_id", "copy", "kind", "at", F.length("part.gap").alias("gap"), F.substring_index(sentences, "\n", -1).alias("before"),
                    F.substring_index(sentences, "\n", 1).alias("head"), "part.value")
        )
    order = Window.partitionBy("doc_id", "copy", "kind").orderBy("at")
    rows = _placed(reduce(DataFrame.union, found)).withColumn("after", F.lead("head").over(order)).filter("value is not null")
    valid = reduce(lambda a, b: a | b, [(F.col("kind") == kind) & _valid(kind, F.col("value")) for kind in PATTERNS])
    return rows.filter(valid).select("doc_id", "kind", "start", "stop", "value", "before", "after")


def _words(text: Column | str) -> Column:
    return F.filter(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.length(w) > 2)


def revealing_terms(docs: DataFrame, values: DataFrame, threshold: float = 0.5, places: int = 3) -> DataFrame:
    """``word`` of each term that discloses a value.

    A term discloses a value if it shares a sentence with it in ``places`` different sentences or
    more, and these hold more than ``threshold`` of all its occurrences in the corpus: one bit or
    less is then missing to know the value from the term. Copies of a sentence count as one place.
    """
    sentence = F.concat_ws(" | ", "before", "after")
    around = values.select("doc_id", F.lower("value").alias("value"), sentence.alias("sentence")).distinct()
    beside = around.select("value", F.xxhash64("sentence").alias("sentence"), F.explode(_words("sentence")).alias("word"))
    pairs = (
        beside.groupBy("word", "value", "sentence").agg(F.count("*").alias("n"))
        .groupBy("word", "value").agg(F.count("*").alias("places"), F.sum("n").alias("beside")).filter(F.col("places") >= places)
    )
    everywhere = docs.select(F.explode_outer(_words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("total"))
    telling = pairs.join(everywhere, "word").filter(F.col("beside") > threshold * F.col("total"))
    return telling.select("word").distinct()


def find_terms(docs: DataFrame, terms: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Every place of each ``word`` of ``terms``: ``doc_id``, ``kind``, ``start`` and ``stop``.

    Words are compared with the terms in the task that reads them, so only terms are shuffled.
    """
    docs = docs.withColumn("copy", F.monotonically_increasing_id())
    words = docs.select("doc_id", F.explode(F.array_distinct(_words("text"))).alias("word"))
    blocks = max(1, -(-terms.count() // block_terms))
    block = F.pmod(F.hash("word"), F.lit(blocks))
    met = reduce(DataFrame.union, [words.join(F.broadcast(terms.filter(block == number)), "word") for number in range(blocks)])
    held = met.groupBy("doc_id").agg(F.collect_set("word").alias("words"))
    pattern = F.concat(F.lit(_BEFORE_WORD + "(?:"), F.array_join("words", "|"), F.lit(")" + _AFTER_WORD))
    parts = docs.join(held, "doc_id").select("doc_id", "copy", F.lit(TERM).alias("kind"), F.posexplode(_parts(pattern)).alias("at", "part"))
    placed = _placed(parts.select("doc_id", "copy", "kind", "at", F.length("part.gap").alias("gap"), "part.value"))
    return placed.filter("value is not null").select("doc_id", "kind", "start", "stop").distinct()


def find_personal_data(docs: DataFrame, threshold: float = 0.5, places: int = 3) -> DataFrame:
    """``doc_id`` and ``spans`` of each document that has any, in order of start, then kind.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null texts have no
    spans. Spans count code points from 0, the end is exclusive, and spans of two kinds may
    overlap. Repeated rows have their spans once. Different texts that share an id get their spans
    together, so they need ids of their own.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    values = find_values(docs).checkpoint()
    spans = values.select("doc_id", "kind", "start", "stop")
    terms = revealing_terms(docs, values, threshold, places).checkpoint()
    if not terms.isEmpty():
        spans = spans.union(find_terms(docs, terms))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    return spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", place.alias("order"), "stop", "kind"))).alias("spans")
    )


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``.

    All columns stay. Overlapping spans become one, named after the first.
    """
    before = Window.partitionBy("doc_id").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("doc_id").orderBy("start", "order")
    merged = (
        spans.select("doc_id", F.inline("spans"))
        .withColumn("new", (F.col("start") >= F.coalesce(F.max("stop").over(before), F.lit(-1))).cast("int"))
        .withColumn("part", F.sum("new").over(order))
        .groupBy("doc_id", "part")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min_by("kind", F.struct("start", "order")).alias("kind"))
        .groupBy(F.col("doc_id").alias("span_doc_id"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop", "kind"))).alias("found_spans"))
    )
    n = F.size("found_spans")
    pieces = F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.concat(
            F.substring(
                F.col("text"),
                F.when(i > 0, F.get("found_spans", i - 1)["stop"]).otherwise(0).cast("int") + 1,
                (F.coalesce(F.get("found_spans", i)["start"], F.length("text")) - F.when(i > 0, F.get("found_spans", i - 1)["stop"]).otherwise(0)).cast("int"),
            ),
            F.coalesce(F.concat(F.lit("["), F.get("found_spans", i)["kind"], F.lit("]")), F.lit("")),
        ),
    )
    text = F.when(n > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    joined = docs.join(merged, docs["doc_id"] == merged["span_doc_id"], "left")
    return joined.withColumn("text", text).select(*docs.columns)
