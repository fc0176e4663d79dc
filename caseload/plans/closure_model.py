"""Closure likelihood: learn how likely a report's case is to be closed, then score open cases.

A logistic regression (Spark MLlib) learns the closed flag of every report from where,
what and when: precinct, offence code, weapon code, victim age, sex and descent, hour
and weekday of the incident and the filing delay. Categorical inputs are indexed and
one-hot encoded; their vocabularies are the distinct values, small by nature (precincts,
offence codes, weapon codes), so the indexers' fit is a bounded distinct per column.
Prepared rows are written once to the session's shared checkpoint folder, and both
training and scoring read them from there.

A recent open case says little: it may still be closed. So only cases reported long
enough before the newest one are learned from. Report numbers are dealt into two halves
by hash, and each half is scored by the model of the other, so no case is scored by a
model that has seen it, revised copies of one report included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import event_timestamp, is_closed, whole_number
from caseload.sources import incident_reports

_READ = [
    "dr_no", "date_occ", "date_rptd", "time_occ", "area_name", "crm_cd", "weapon_used_cd", "vict_age", "vict_sex",
    "vict_descent", "status_desc",
]

# Categorical inputs of the model (text, a missing value is its own category).
CATEGORICAL = ("precinct", "crm_cd", "weapon_used_cd", "vict_sex", "vict_descent", "weekday")
# Numeric inputs of the model.
NUMERIC = ("age", "age_missing", "hour", "log_delay_days", "delay_missing")

# A case reported this many days before the newest report counts as settled.
SETTLED_DAYS = 365
# Each model learns from about this many rows, chosen by a hash of the report number.
TRAINING_ROWS = 1_000_000


def closure_features(reports: DataFrame) -> DataFrame:
    """One row per report with the model inputs, ``label`` (1.0 closed) and ``is_open``.

    Missing text becomes the category ``(missing)``; a missing or unusable age or delay
    is 0 with a flag column set, so no row is dropped.
    """
    occurred = event_timestamp("date_occ", lenient=True)
    reported = event_timestamp("date_rptd", lenient=True)
    delay = F.datediff(F.to_date(reported), F.to_date(occurred))
    hhmm = whole_number("time_occ")
    age = whole_number("vict_age")

    def category(c):
        t = F.trim(F.col(c))
        return F.when(t.isNull() | (t == ""), F.lit("(missing)")).otherwise(t)

    closed = is_closed("status_desc")
    return reports.select(
        "dr_no",
        "source",
        F.to_date(reported).alias("reported"),
        category("area_name").alias("precinct"),
        category("crm_cd").alias("crm_cd"),
        category("weapon_used_cd").alias("weapon_used_cd"),
        category("vict_sex").alias("vict_sex"),
        category("vict_descent").alias("vict_descent"),
        F.coalesce(F.date_format(occurred, "E"), F.lit("(missing)")).alias("weekday"),
        F.when(age > 0, age).otherwise(F.lit(0)).cast("double").alias("age"),
        F.when(age > 0, 0.0).otherwise(1.0).alias("age_missing"),
        F.when((hhmm >= 0) & (hhmm < 2400), F.floor(hhmm / 100)).otherwise(F.lit(0)).cast("double").alias("hour"),
        F.when(delay >= 0, F.log1p(delay.cast("double"))).otherwise(F.lit(0.0)).alias("log_delay_days"),
        F.when(delay >= 0, 0.0).otherwise(1.0).alias("delay_missing"),
        F.when(closed, 1.0).otherwise(0.0).alias("label"),
        (~closed & F.trim("status_desc").isNotNull()).alias("is_open"),
    )


def closure_model_spec(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Index and one-hot encode the categories, assemble the features, fit a logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def closure_scores(features: DataFrame, settled_days: int = SETTLED_DAYS, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``features`` with ``closure_probability``, from a model that did not learn from the row's report.

    ``features`` comes from :func:`closure_features`. Where the other half holds no settled
    case, there is nothing to learn from and the probability is null.
    """
    rows = features.withColumn("half", F.pmod(F.xxhash64("dr_no"), F.lit(2))).checkpoint()
    newest = rows.agg(F.max("reported")).first()[0]
    settled = rows.where(F.col("reported") <= F.date_sub(F.lit(newest).cast("date"), settled_days))
    sizes = {r["half"]: r["count"] for r in settled.groupBy("half").count().collect()}
    parts = []
    for half in (0, 1):
        mine, others = rows.where(F.col("half") == half), sizes.get(1 - half, 0)
        if others:
            chosen = F.pmod(F.xxhash64("dr_no", F.lit("chosen")), F.lit(max(1, others // training_rows))) == 0
            model = closure_model_spec().fit(settled.where((F.col("half") == 1 - half) & chosen))
            scored = model.transform(mine).withColumn("closure_probability", vector_to_array("probability").getItem(1))
        else:
            scored = mine.withColumn("closure_probability", F.lit(None).cast("double"))
        parts.append(scored.select(*features.columns, "closure_probability"))
    return parts[0].union(parts[1])


def closure_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of being closed for every open case of both period tables."""
    scores = closure_scores(closure_features(incident_reports(spark, tables_dir, columns=_READ)))
    return scores.where("is_open").select("dr_no", "source", "precinct", "crm_cd", "closure_probability")
