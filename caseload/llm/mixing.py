"""Sampling rates that bring a corpus to target shares of each domain.

Documents have no hard domain. A classifier trained on a labelled table gives each document a
probability for every domain, so its tokens count towards all of them in part. The rates are the
solution of a least-squares problem, rates not below zero, in which the expected tokens of each
domain match their targets. Projected descent solves it: a pass sums each domain's tokens over
the corpus, and the next one moves every rate against what is missing or too much. How far depends
on the documents that can still move, those whose rate is above zero.

Rates are never stored. A rate follows from the start and the few numbers that each pass found,
so a lost task computes its rows again from the posteriors alone.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def _words(docs: DataFrame) -> DataFrame:
    words = F.filter(F.split(F.coalesce("text", F.lit("")), BLANKS), lambda w: w != "")
    return docs.select("*", words.alias("words"))


def domain_posteriors(
    docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = 20_000, features: int = 4096
) -> DataFrame:
    """``doc_id``, ``tokens`` and ``posterior``, a probability per domain, for every document.

    ``labelled`` has ``doc_id`` and ``domain``. About ``sample`` labelled documents, chosen by a
    hash of their id, train the classifier; ids that ``docs`` lacks and other domains are ignored.
    With fewer than two domains among them, each document has its domains' shares instead.
    """
    number = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")).cast("double") - 1
    known = labelled.select("doc_id", number.alias("label")).filter("label >= 0").dropDuplicates(["doc_id"])
    step = max(1, known.count() // sample)
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    rows = _words(docs.select("doc_id", "text"))
    training = rows.join(known, "doc_id").select("words", "label").repartition(8).checkpoint()
    shares = {int(r.label): r["count"] for r in training.groupBy("label").count().collect()}
    tokens = F.size("words").cast("double").alias("tokens")
    if len(shares) < 2:
        total = max(1, sum(shares.values()))
        fixed = [shares.get(i, 0) / total if shares else 1 / len(domains) for i in range(len(domains))]
        return rows.select("doc_id", tokens, F.array(*[F.lit(float(p)) for p in fixed]).alias("posterior"))
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=15, regParam=1e-3, family="multinomial"),
    ]
    scored = Pipeline(stages=stages).fit(training).transform(rows)
    probability = vector_to_array("probability")
    present = max(shares) + 1  # the classifier has no place for later domains without examples
    return scored.select(
        "doc_id", tokens, F.concat(probability, F.array_repeat(F.lit(0.0), len(domains) - present)).alias("posterior")
    )


def _rate(start: float, steps: list[np.ndarray], amounts: list[Column]) -> Column:
    """The rate after all steps, none of which takes it below zero."""
    if not steps:
        return F.lit(start)
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(
        moves, F.lit(start), lambda rate, move: F.greatest(F.lit(0.0), rate - sum((move[i] * a for i, a in enumerate(amounts)), F.lit(0.0)))
    )


def fit_rates(
    posteriors: DataFrame, targets: Mapping[str, float], total_tokens: float | None = None,
    most_passes: int = 25, tolerance: float = 1e-3,
) -> DataFrame:
    """``doc_id``, ``tokens``, ``posterior`` and ``rate``, how often to draw each document.

    ``targets`` gives each domain's share of ``total_tokens`` (by default what the corpus has), in
    the order of ``posterior``. Residuals are weighted by the inverse of the domains' token
    covariance; a step that would raise them is halved. Targets out of reach are met as closely as
    rates of zero or more allow, and a warning names the shares reached whenever they miss the
    targets by more than ``tolerance``. Documents without words keep the starting rate, as they
    weigh nothing.
    """
    shares = np.array(list(targets.values()), float)
    count = len(shares)
    amounts = [F.col("tokens") * F.col("posterior")[i] for i in range(count)]

    def totals(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain at these rates, and their covariance over documents with a rate above zero."""
        live = F.when(F.col("rate") > 0, 1.0)
        sums = [F.sum(F.col("rate") * a) for a in amounts] + [F.sum(live * a * b) for a in amounts for b in amounts]
        found = posteriors.withColumn("rate", rate).agg(*[x.alias(f"s{i}") for i, x in enumerate(sums)]).first()
        values = np.array([x or 0.0 for x in found])
        return values[:count], values[count:].reshape(count, count)

    tokens, spread = totals(F.lit(1.0))
    goal = shares / shares.sum() * (total_tokens or tokens.sum())
    start = float(goal.sum() / tokens.sum()) if tokens.sum() else 1.0
    weights = np.linalg.pinv(spread, rcond=1e-9)
    steps: list[np.ndarray] = []
    missing = tokens * start - goal
    step = weights @ missing
    for _ in range(most_passes):
        if np.abs(missing).sum() <= tolerance * goal.sum():
            break
        reached, spread = totals(_rate(start, [*steps, step], amounts))
        error, left = missing @ weights @ missing, (reached - goal) @ weights @ (reached - goal)
        if left > error:
            step = step / 2
            continue
        steps.append(step)
        missing = reached - goal
        if error - left <= 1e-6 * error:
            break
        step = np.linalg.pinv(spread, rcond=1e-9) @ missing
    if tokens.sum() and np.abs(missing).sum() > tolerance * goal.sum():
        got = ", ".join(f"{name} {x:.4f} of {y:.4f}" for name, x, y in zip(targets, (goal + missing) / goal.sum(), goal / goal.sum()))
        warnings.warn(f"Target shares of tokens were not met: {got}", stacklevel=2)
    return posteriors.withColumn("rate", _rate(start, steps, amounts))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], total_tokens: float | None = None) -> DataFrame:
    """Rates for every document of ``docs``, which needs ``doc_id`` and ``text``.

    Null and blank texts have no tokens. Repeated rows are each given a rate of their own.
    """
    posteriors = domain_posteriors(docs, labelled, list(targets)).checkpoint()
    return fit_rates(posteriors, targets, total_tokens)
