"""Secrets left in texts: candidates by shape, told from look-alikes by a random forest.

Long runs of key-like characters are candidates, and so is whatever is assigned to a key-like
name, however short. Checksums, identifiers, placeholders and long words look the same, so a forest trained on labelled findings weighs length, changes between kinds of
characters, how much of the candidate is made of words that the corpus uses, its source and the
words beside it. Only DataFrame functions and Spark's own learners are used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Names that secrets are assigned to.
NAMES = "passwords?|passwd|pwd|passphrase|secrets?|tokens?|api[_-]?keys?|access[_-]?keys?|private[_-]?keys?|credentials?"
# A value of six characters or more after such a name, or a run of 16 or more with a digit. An
# equals sign belongs to a run only at its end. Looking back for a name is slow, so the two short
# looks before it first rule out every place that doesn't follow an assignment.
CANDIDATE = (
    r"(?<=[:=>\s\"'])(?<=[:=]>?\s{0,3}[\"']?)"
    rf"(?<=(?i:{NAMES})[\"']?\s{{0,3}}(?::=|=>|[:=])\s{{0,3}}[\"']?)[^\s\"'<>,;:=][^\s\"'<>,;]{{5,}}+"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
)
# What every text with a candidate holds: a long run, or an assignment to a name.
HINT = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16}}|[:=](?<=(?i:{NAMES})[\"'\s]{{0,4}}[:=])"
NUMBERS = ("size", "digit_share", "upper_share", "changes", "word_share", "kinds")


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``start`` (code points), ``candidate`` and the words on either side of it."""
    parts = F.arrays_zip(
        F.split("text", CANDIDATE, -1).alias("gap"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate")
    )
    order = Window.partitionBy("doc_id", "copy").orderBy("at")
    word = r"(\p{L}+)[^\p{L}]*$"
    return (
        docs.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("copy"))
        .filter(F.regexp_like("text", F.lit(HINT)))
        .select("doc_id", "source", "copy", F.posexplode_outer(parts).alias("at", "part"))
        .select("doc_id", "source", "copy", "at", F.length("part.gap").alias("gap"), F.right("part.gap", F.lit(40)).alias("before"),
                F.left("part.gap", F.lit(40)).alias("head"), "part.candidate")
        .withColumn("after", F.lead("head").over(order))
        .withColumn("stop", F.sum(F.col("gap") + F.coalesce(F.length("candidate"), F.lit(0))).over(order))
        .filter("candidate is not null")
        .select(
            "doc_id", "source", (F.col("stop") - F.length("candidate")).alias("start"), "candidate",
            F.lower(F.regexp_extract("before", word, 1)).alias("word_before"),
            F.lower(F.regexp_extract("after", r"^[^\p{L}]*(\p{L}+)", 1)).alias("word_after"),
            F.regexp_extract("before", r"([^\p{L}\p{N}\s]*)\s*[^\p{L}\p{N}\s]*$", 0).alias("mark_before"),
        )
    )


def corpus_words(docs: DataFrame, least: int = 20) -> DataFrame:
    """Lower-case words of three letters or more that the corpus uses ``least`` times."""
    words = docs.select(F.explode_outer(F.split("text", r"[\x20\x09-\x0D]+")).alias("piece"))
    return (
        words.groupBy("piece").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
        .select(F.lower("piece").alias("piece")).filter(r"piece rlike '^[a-z]{3,}$'").distinct()
    )


def _features(found: DataFrame, words: DataFrame) -> DataFrame:
    text = F.col("candidate")
    size = F.length(text)
    pieces = found.select("candidate").distinct().select(
        "candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))).alias("piece")
    )
    covered = pieces.join(words, "piece").groupBy("candidate").agg(F.sum(F.length("piece")).alias("covered"))

    def count(pattern: str):
        return F.regexp_count(text, F.lit(pattern))

    return found.join(covered, "candidate", "left").select(
        *found.columns,
        F.least(size, F.lit(200)).cast("double").alias("size"),
        (count("[0-9]") / size).alias("digit_share"),
        (count("[A-Z]") / size).alias("upper_share"),
        (count("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])") / size).alias("changes"),
        (F.coalesce("covered", F.lit(0)) / size).alias("word_share"),
        ((count("[a-z]") > 0).cast("int") + (count("[A-Z]") > 0).cast("int") + (count("[^A-Za-z0-9]") > 0).cast("int")).cast("double").alias("kinds"),
    )


def scan_secrets(docs: DataFrame, findings: DataFrame, sample: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """One row per candidate: where it is, ``probability`` of being a secret, and ``is_secret``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``findings`` are labelled findings with the
    columns of :func:`find_candidates` and ``is_secret``; about ``sample`` of them, chosen by hash,
    train the forest. Null texts have no candidates; repeated ones are reported at each place.
    Unless findings have both labels, there is nothing to learn: every candidate counts as a
    secret, with a null probability.
    """
    words = corpus_words(docs).checkpoint()
    findings = findings.checkpoint()
    step = max(1, findings.count() // sample)
    chosen = findings.filter(F.pmod(F.xxhash64("doc_id", "start"), F.lit(step)) == 0)
    labelled = _features(chosen, words).withColumn("label", F.col("is_secret").cast("double")).fillna("").repartition(8).checkpoint()
    scored = _features(find_candidates(docs).checkpoint(), words).fillna("", ["source", "word_before", "word_after", "mark_before"])
    if labelled.select("label").distinct().count() < 2:
        return scored.select("doc_id", "start", "candidate", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    model = Pipeline(
        stages=[
            FeatureHasher(inputCols=["source", "word_before", "word_after", "mark_before"], outputCol="beside", numFeatures=256),
            VectorAssembler(inputCols=[*NUMBERS, "beside"], outputCol="features"),
            RandomForestClassifier(numTrees=30, maxDepth=8, seed=1),
        ]
    ).fit(labelled)
    scored = model.transform(scored)
    probability = vector_to_array("probability")[1]
    return scored.select(
        "doc_id", "start", "candidate", probability.alias("probability"), (probability >= threshold).alias("is_secret")
    )
