"""Quality rules that compare each document with how its language is usually written.

Fixed rules come first: too few words, or too much of the text made of repeated passages.
What passes is compared with language references learned from the whole corpus: how often each
class of character occurs, and how often the language's commonest words do. A document stays if
its Jensen-Shannon distance from the nearest language is small on both. Histograms of short
texts are mostly chance, so texts below a length are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseload.llm.words import blocks, window_codes, word_codes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Classes of bytes inside words: lower case, upper case, digits, sentence marks, other ASCII
# marks, and letters beyond ASCII (lead bytes). Blanks and continuation bytes are in none.
CLASSES = 6
_CLASS = np.full(256, CLASSES, np.uint8)
_CLASS[33:127] = 4
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[list(b".,;:!?'\"()-")] = 3
_CLASS[192:] = 5


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``common_words`` is how many words a language reference lists; ``min_words`` is the length
    from which texts are compared; the distances are square roots of divergences in bits, 0 to 1.
    """

    least_words: int = 20
    most_repeated_percent: int = 30
    common_words: int = 40
    min_words: int = 60
    max_character_distance: float = 0.3
    max_word_distance: float = 0.5


def _class_counts(texts: list[bytes | None]) -> np.ndarray:
    return np.array(
        [np.bincount(_CLASS[np.frombuffer(t or b"", np.uint8)], minlength=CLASSES + 1)[:CLASSES] for t in texts], np.int64
    ).reshape(-1, CLASSES)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character classes (``code`` 0 to 5) and words per language of a block."""
    for batch in blocks(batches):
        texts = batch["text"].to_pylist()
        codes, ends = word_codes(texts)
        chars = _class_counts(texts)
        langs = batch["lang"].dictionary_encode()
        groups = langs.indices.to_numpy(zero_copy_only=False)
        owner = np.repeat(groups, np.diff(ends, prepend=0))
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            words, times = np.unique(codes[owner == number], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * (CLASSES + len(words)), pa.string()),
                    pa.array([False] * CLASSES + [True] * len(words)),
                    pa.array(np.concatenate((np.arange(CLASSES), words.view(np.int64)))),
                    pa.array(np.concatenate((chars[groups == number].sum(axis=0), times))),
                ],
                ["lang", "word", "code", "n"],
            )


@dataclass(frozen=True)
class References:
    """Shares of character classes and of common words, one row per language."""

    characters: np.ndarray
    words: np.ndarray  # codes of the common words of any language, in order
    shares: np.ndarray  # share of each of these words, then of all others
    listed: np.ndarray  # which of the words are common in the language


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> References:
    """Learn the references from every document that names its language in ``lang``.

    Only the listed words of each language come to the driver, ``common_words`` rows per language.
    """
    tallies = (
        docs.select(F.col("text").cast("binary"), F.col("lang").cast("string"))
        .filter("text is not null and lang is not null")
        .mapInArrow(_tallies, "lang string, word boolean, code long, n long")
        .groupBy("lang", "word", "code")
        .agg(F.sum("n").alias("n"))
    )
    place = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "code")
    listed = tallies.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= rules.common_words)
    totals = tallies.groupBy("lang", "word").agg(F.sum("n").alias("total"))
    rows = listed.join(totals, ["lang", "word"]).select("lang", "word", "code", "n", "total").collect()
    langs = sorted({r.lang for r in rows if r.word})
    words = np.unique(np.array([r.code for r in rows if r.word], np.int64).view(np.uint64))
    characters = np.zeros((len(langs), CLASSES))
    shares = np.zeros((len(langs), len(words) + 1))
    for r in rows:
        if r.lang in langs:
            if r.word:
                shares[langs.index(r.lang), np.searchsorted(words, np.int64(r.code).view(np.uint64))] = r.n / r.total
            else:
                characters[langs.index(r.lang), r.code] = r.n / r.total
    listed_words = shares[:, :-1] > 0
    shares[:, -1] = 1 - shares.sum(axis=1)
    return References(characters, words, shares, listed_words)


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts from one distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2

    def part(x: np.ndarray) -> np.ndarray:
        return (x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1))).sum(axis=1)

    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(reference, p.shape))) / 2, 0, 1))


def _repeated_words(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words per text inside word windows that the text holds twice or more."""
    lengths = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(ends)), lengths)
    runs = window_codes(codes, REPEAT_WINDOW)
    text = owner[: len(runs)]
    at = np.flatnonzero(np.arange(len(runs)) + REPEAT_WINDOW <= ends[text])
    runs = runs[at] ^ (text[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(runs)
    equal = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    edge = np.zeros(len(codes) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edge)[: len(codes)] > 0
    return np.bincount(owner[covered], minlength=len(ends))


def _distances(codes: np.ndarray, ends: np.ndarray, chars: np.ndarray, known: References) -> tuple[np.ndarray, np.ndarray]:
    """Both distances of each text from its nearest language, by the sum of the two."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    place = np.minimum(np.searchsorted(known.words, codes), max(0, len(known.words) - 1))
    place[known.words[place] != codes] = len(known.words)
    width = len(known.words) + 1
    counts = np.bincount(owner * width + place, minlength=len(ends) * width).reshape(-1, width)
    lengths = counts.sum(axis=1)
    best = np.full((3, len(ends)), 3.0)
    for row, characters in enumerate(known.characters):
        listed = counts[:, :-1][:, known.listed[row]]
        words = np.column_stack((listed, lengths - listed.sum(axis=1)))
        share = np.append(known.shares[row, :-1][known.listed[row]], known.shares[row, -1])
        a, b = js_distance(chars, characters), js_distance(words, share)
        best = np.where(a + b < best[0], (a + b, a, b), best)
    return best[1], best[2]


def _judge(known: References, rules: QualityRules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [t or b"" for t in batch["text"].to_pylist()]
            codes, ends = word_codes(texts)
            n_words = np.diff(ends, prepend=0)
            chars = _class_counts(texts)
            follow = [np.count_nonzero((np.frombuffer(t, np.uint8) & 0xC0) == 0x80) for t in texts]
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            repeated = _repeated_words(codes, ends)
            failed = (n_words < rules.least_words) | (100 * repeated > rules.most_repeated_percent * n_words)
            if len(known.characters):
                character, word = _distances(codes, ends, chars, known)
            else:
                character = word = np.zeros(len(texts))
            usual = (character <= rules.max_character_distance) & (word <= rules.max_word_distance)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "word_chars": np.array([len(t.translate(None, b" \t\n\v\f\r")) for t in texts], np.int64) - follow,
                "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
                "n_repeat_words": repeated.astype(np.int64),
                "base_failed": failed,
                "kept": ~failed & (usual | (n_words < rules.min_words)),
                "character_distance": character,
                "word_distance": word,
            }
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))

    return run


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(), references: References | None = None) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. ``lang`` serves
    only to learn the references, unless they are given. Null and blank texts have no words and
    fail. Without any labelled text only the fixed rules decide.
    """
    if references is None:
        references = language_references(docs, rules)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        _judge(references, rules),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, character_distance double, word_distance double",
    )
