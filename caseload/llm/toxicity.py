"""Toxicity of texts: gradient-boosted trees over a few dense features, calibrated to probabilities.

Insults are known from a short list and learned from labelled texts: words, and beginnings of
words, that toxic texts use much more often than others. For texts that train the trees, these
weights come from the other texts only, so that the trees see them as they will be for new texts.
The remaining features say how close insults stand to "you", and how often a text shouts, uses
marks, or writes words with look-alike signs. Isotonic regression on texts that the trees haven't
seen turns their output into the chance that a text is labelled toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.words import blocks

# Common English insults, to start from where few texts are labelled.
INSULTS = frozenset(
    "idiot moron stupid dumb fool loser scum trash garbage pathetic worthless disgusting clown ugly jerk imbecile cretin "
    "filth vermin coward liar pig bastard bitch".split()
)
# "You" and "your" in the languages of the corpus.
SECOND_PERSON = frozenset(
    "you your yours yourself ur u du dich dir dein deine deiner deinen ihr euch euer tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
# Signs written in place of letters.
_LOOK_ALIKES = str.maketrans("013457@$!|", "oieastasil")
_BEGINNINGS = (4, 5, 6, 8)
_FOLDS = 4
_REACH = 5  # words between an insult and "you"
_STRONG = 2.5  # weight, the logarithm of a ratio, from which a word counts as an insult
_REMEMBERED = 500_000  # different pieces of text a task remembers

_HIDDEN = re.compile(r"[^\W\d_][*@$!|.\d_-]+[^\W\d_]")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _word(piece: str) -> tuple[str, bool]:
    """The word in a piece of text without its marks, and whether it hides letters behind other signs."""
    if piece.isalpha():
        return piece.lower(), False
    hidden = _HIDDEN.search(piece) is not None
    lower = piece.lower()
    return _NOT_LETTERS.sub("", lower.translate(_LOOK_ALIKES) if hidden else lower), hidden


def _terms(word: str) -> list[str]:
    """The word itself, marked by a full stop, and its beginnings."""
    return [word + ".", *[word[:n] for n in _BEGINNINGS if len(word) >= n]]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that use each term, by label and fold."""
    for batch in blocks(batches):
        counts: Counter = Counter()
        for text, group in zip(batch["text"].to_pylist(), batch["part"].to_pylist()):
            terms = {t for piece in set((text or "").split()) for t in _terms(_word(piece)[0])}
            counts.update((t, group) for t in terms)
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array(counts.values(), pa.int64())], ["term", "part", "n"]
        )


def _weights(counts: np.ndarray, texts: np.ndarray, least: int) -> np.ndarray:
    """How much more often toxic texts use each term, as a logarithm; 0 for rare terms."""
    shares = (counts + 0.5) / (texts + 1.0)
    return np.where(counts[:, 1] >= least, np.log(shares[:, 1] / shares[:, 0]), 0.0)


def learn_insults(labelled: DataFrame, most_terms: int = 10_000, least: int = 3) -> list[dict[str, float]]:
    """Weights of terms learned without each fold of the texts in turn, then from all of them.

    ``labelled`` has ``text`` and ``part``, twice the fold plus the label. At most ``most_terms``
    terms are kept, those that tell most toxic texts apart.
    """
    parts = range(2 * _FOLDS)
    sizes = {r.part: r["count"] for r in labelled.groupBy("part").count().collect()}
    texts = np.array([sizes.get(p, 0) for p in parts]).reshape(_FOLDS, 2)
    by_part = [F.sum(F.when(F.col("part") == p, F.col("n")).otherwise(0)).alias(f"p{p}") for p in parts]
    counts = labelled.mapInArrow(_term_counts, "term string, part int, n long").groupBy("term").agg(*by_part)
    toxic, clean = (sum((F.col(f"p{2 * f + label}") for f in range(_FOLDS)), F.lit(0)) for label in (1, 0))
    total = texts.sum(axis=0)
    weight = F.log((toxic + 0.5) / float(total[1] + 1)) - F.log((clean + 0.5) / float(total[0] + 1))
    rows = counts.filter((toxic >= least) & (weight > 1)).orderBy((toxic * weight).desc(), "term").limit(most_terms).toPandas()
    table = rows[[f"p{p}" for p in parts]].to_numpy(np.int64).reshape(-1, _FOLDS, 2)
    left_out = [table.sum(axis=1) - table[:, fold] for fold in range(_FOLDS)]
    weights = [_weights(c, total - texts[fold], least) for fold, c in enumerate(left_out)] + [_weights(table.sum(axis=1), total, least)]
    return [{t: float(w) for t, w in zip(rows["term"], ws) if w > 1} for ws in weights]


class _Pieces(dict):
    """Numbers the different pieces of texts and keeps what is known of each."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.known: list[tuple[float, ...]] = []

    def __missing__(self, piece: str) -> int:
        word, hidden = _word(piece)
        weight = max((self.weights.get(t, 0.0) for t in _terms(word)), default=0.0)
        marks = sum(piece.count(m) for m in "!?")
        self.known.append((weight, word in INSULTS, word in SECOND_PERSON, len(word) > 1 and piece.isupper(), marks, hidden))
        self[piece] = number = len(self)
        return number


def text_features(texts: list[str | None], pieces: _Pieces) -> np.ndarray:
    """Ten numbers for each text; all are 0 for a text without words."""
    numbers, ends = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        numbers += map(pieces.__getitem__, (text or "").split())
        ends[i] = len(numbers)
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(texts)), sizes)
    known = np.array(pieces.known, np.float64).reshape(-1, 6)[np.array(numbers, np.int64)]
    weight, listed, you = known[:, 0], known[:, 1], known[:, 2]
    insult = (weight >= _STRONG) | (listed > 0)
    spoken = np.concatenate(([0], np.cumsum(you)))
    at = np.arange(len(numbers))
    start, stop = (ends - sizes)[owner], ends[owner]
    near = spoken[np.minimum(at + _REACH + 1, stop)] > spoken[np.maximum(at - _REACH, start)]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, len(texts))

    n = np.maximum(sizes, 1)
    insults = total(insult)
    highest = np.zeros(len(texts))
    np.maximum.at(highest, owner, weight)
    return np.column_stack((
        np.log1p(sizes), np.log1p(insults), insults / n, total(weight) / n, highest, np.log1p(total(listed)),
        total(insult & near) / n, total(known[:, 3]) / n, total(known[:, 4]) / n, total(known[:, 5]) / n,
    ))


def _features(lexicons: list[dict[str, float]]):
    """Features by the lexicon that ``fold`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [_Pieces(weights) for weights in lexicons]
        for batch in blocks(batches):
            texts, folds = batch["text"].to_pylist(), batch["fold"].to_numpy(zero_copy_only=False)
            out = np.zeros((len(batch), 10))
            for fold in np.unique(folds):
                rows = np.flatnonzero(folds == fold)
                out[rows] = text_features([texts[i] for i in rows], pieces[fold])
                if len(pieces[fold]) > _REMEMBERED:
                    pieces[fold] = _Pieces(lexicons[fold])
            others = [batch[c] for c in batch.schema.names if c not in ("text", "fold")]
            names = [c for c in batch.schema.names if c not in ("text", "fold")]
            yield pa.RecordBatch.from_arrays([*others, pa.array(list(out), pa.list_(pa.float64()))], [*names, "features"])

    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` needs ``text`` and ``toxic`` (0 or 1, null
    rows are ignored). About ``sample`` labelled texts, chosen by a hash of the text, are learned
    from; copies of a text are always learned from or left out together. Null and blank texts
    are scored like any other, by their features, which are all 0. If the labels are all the same
    or there are none, every score is the share of toxic ones (0 without any).
    """
    code = F.xxhash64("text")
    chosen = F.pmod(code, F.lit(max(1, labelled.count() // sample))) == 0
    texts = (
        labelled.filter("toxic is not null and text is not null").filter(chosen)
        .select("text", F.col("toxic").cast("int").alias("label"), F.pmod(F.shiftrightunsigned(code, 20), F.lit(_FOLDS)).cast("int").alias("fold"),
                (F.pmod(F.shiftrightunsigned(code, 40), F.lit(4)) == 0).alias("checks"))
        .withColumn("part", F.col("fold") * 2 + F.col("label")).checkpoint()
    )
    asked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(_FOLDS).alias("fold"))
    kinds = {(r.label, r.checks) for r in texts.select("label", "checks").distinct().collect()}
    if len(kinds) < 4:
        share = texts.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return asked.select("doc_id", F.lit(share).alias("score"))
    lexicons = learn_insults(texts)
    vector = array_to_vector("features").alias("features")
    rows = texts.select("text", "fold", "label", "checks").mapInArrow(_features(lexicons), "label int, checks boolean, features array<double>")
    rows = rows.select(F.col("label").cast("double"), "checks", vector).checkpoint()
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, subsamplingRate=0.8, seed=1).fit(rows.filter("not checks"))

    def raw(table: DataFrame) -> DataFrame:
        return trees.transform(table).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    scale = IsotonicRegression(featuresCol="raw").fit(raw(rows.filter("checks")))
    found = asked.mapInArrow(_features(lexicons), "doc_id long, features array<double>").select("doc_id", vector)
    return scale.transform(raw(found)).select("doc_id", F.col("prediction").alias("score"))
