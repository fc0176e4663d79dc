"""Language of texts, word by word, with spans for texts that mix languages.

The model scores a word by its letter trigrams in each language. A text's path through the
languages is the one that maximises the sum of word scores less a penalty for every switch
(Viterbi), so one odd word does not start a new span but a foreign sentence does. Before that,
the scripts of a text's letters rule out languages that are not written in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.words import blocks

BUCKETS = 1 << 16
UNKNOWN = "und"

# First code points of script blocks and the script that starts there; "" holds no letters of its own.
SCRIPTS = (
    (0x0000, ""), (0x0041, "Latin"), (0x005B, ""), (0x0061, "Latin"), (0x007B, ""), (0x00AA, "Latin"), (0x00AB, ""),
    (0x00B5, "Latin"), (0x00B6, ""), (0x00BA, "Latin"), (0x00BB, ""), (0x00C0, "Latin"), (0x00D7, ""),
    (0x00D8, "Latin"), (0x00F7, ""), (0x00F8, "Latin"), (0x02B0, ""), (0x0370, "Greek"), (0x0400, "Cyrillic"),
    (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"),
    (0x0980, "Bengali"), (0x0A00, "other"), (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x2C00, "other"), (0x2E00, ""), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, ""),
    (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, ""), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, ""), (0xFE70, "Arabic"), (0xFEFF, ""), (0xFF21, "Latin"),
    (0xFF3B, ""), (0xFF41, "Latin"), (0xFF5B, ""), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, ""),
    (0x10000, "other"), (0x1D000, ""), (0x1E000, "other"), (0x1F000, ""), (0x20000, "Han"), (0xE0000, ""),
)
_SCRIPT_NAMES = tuple(sorted({name for _, name in SCRIPTS}))  # "" comes first
_SCRIPT_OF = np.repeat(
    np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8),
    np.diff([start for start, _ in SCRIPTS] + [0x110000]),
)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of trigram buckets and shares of scripts, one column per language."""

    languages: tuple[str, ...]
    scores: np.ndarray  # BUCKETS x languages, log of a trigram's share relative to the other languages
    written: np.ndarray  # scripts x languages, whether the language uses the script


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts end to end, their scripts, and where each text ends."""
    lowered = [(t or "").lower() + "\n" for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    return points, _SCRIPT_OF[points], np.cumsum([len(t) for t in lowered])


def _trigrams(points: np.ndarray, scripts: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each code point; everything but letters counts as a blank."""
    letters = np.where(scripts > 0, points, 32).astype(np.uint64)
    around = np.concatenate(([32], letters, [32])).astype(np.uint64)
    mixed = (around[:-2] << np.uint64(42)) ^ (around[1:-1] << np.uint64(21)) ^ around[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams and, from ``BUCKETS`` on, scripts per language."""
    for batch in blocks(batches):
        points, scripts, ends = _letters(batch["text"].to_pylist())
        langs = batch["lang"].dictionary_encode()
        owner = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))[scripts > 0]
        width = BUCKETS + len(_SCRIPT_NAMES)
        size = width * len(langs.dictionary)
        counts = np.bincount(owner * width + _trigrams(points, scripts)[scripts > 0], minlength=size)
        counts += np.bincount(owner * width + BUCKETS + scripts[scripts > 0], minlength=size)
        seen = np.flatnonzero(counts)
        names = np.array(langs.dictionary.to_pylist(), object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[seen // width], pa.string()), pa.array(seen % width), pa.array(counts[seen])],
            ["lang", "bucket", "n"],
        )


def learn_languages(docs: DataFrame, sample: int = 20_000, max_languages: int = 200) -> LanguageModel:
    """Fit a model on about ``sample`` documents, spread evenly over those with a text and a language.

    The model has a fixed size for each language, so it can travel to every task. Languages named
    by less than one in 10,000 sampled documents may go unseen; more than ``max_languages`` is an
    error, as it means that ``lang`` holds something else.
    """
    labelled = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter(
        "text is not null and lang is not null"
    )
    total = labelled.count()
    step = max(1, total // sample)
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(step)) == 0) if step > 1 else labelled
    counts = chosen.mapInArrow(_tallies, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    languages = [r.lang for r in counts.select("lang").distinct().limit(max_languages + 1).collect()]
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages; is the column lang right?")
    languages.sort()
    table = np.zeros((BUCKETS + len(_SCRIPT_NAMES), len(languages)))
    rows = counts.toArrow()
    column = rows["lang"].to_pandas().map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    table[rows["bucket"].to_numpy(), column] = rows["n"].to_numpy()
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_SCRIPT_NAMES), 0), bool))
    shares = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS))
    scores = (shares - shares.mean(axis=1, keepdims=True)).astype(np.float32)
    written = scripts >= 0.02 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(tuple(languages), scores, written)


def _word_scores(scores: np.ndarray, grams: np.ndarray, letter: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Sum of the letters' scores of each word, some words at a time, as each letter has a row of scores."""
    sums = np.empty((len(head), scores.shape[1]), np.float32)
    edges = np.append(head, len(grams))
    for first in range(0, len(head), 50_000):
        start, stop = edges[first], edges[min(first + 50_000, len(head))]
        each = scores[grams[start:stop]]
        each[~letter[start:stop]] = 0
        np.add.reduceat(each, head[first : first + 50_000] - start, out=sums[first : first + 50_000])
    return sums


def _paths(scores: np.ndarray, ends: np.ndarray, allowed: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; texts advance together, one word at a time."""
    lengths = np.diff(ends, prepend=0)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (ends - np.diff(ends, prepend=0))[order], lengths[order]
    barred = np.where(allowed[order], 0, -1e9).astype(np.float32)
    came = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    best = barred.copy()
    own = np.arange(scores.shape[1])
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(active):  # the n longest texts have a word here
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top] - penalty
        stay = now >= switched[:, None]
        at = starts[:n] + step
        came[at] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, now, switched[:, None]) + scores[at] + barred[:n]
    path = np.zeros(len(scores), np.int64)
    state = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def _label(model: LanguageModel, penalty: float, with_spans: bool):
    names = np.array([*model.languages, UNKNOWN], object)

    def spans_of(path: np.ndarray) -> list[dict]:
        new = np.flatnonzero(np.append(True, path[1:] != path[:-1])) if len(path) else []
        stops = np.append(new[1:], len(path)) if len(path) else []
        return [{"lang": names[path[a]], "first_word": int(a), "last_word": int(b) - 1} for a, b in zip(new, stops)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            points, scripts, ends = _letters(batch["text"].to_pylist())
            letter = scripts > 0
            head = np.flatnonzero(letter & ~np.append(False, letter[:-1]))  # words are runs of letters
            word_ends = np.searchsorted(head, ends)
            lengths = np.diff(word_ends, prepend=0)
            if len(head) and model.languages:
                text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                used = np.zeros((len(ends), len(_SCRIPT_NAMES)), bool)
                used[text[letter], scripts[letter]] = True
                allowed = used.astype(np.int64) @ model.written > 0
                allowed |= ~allowed.any(axis=1, keepdims=True)
                scores = _word_scores(model.scores, _trigrams(points, scripts), letter, head)
                path = _paths(scores, word_ends, allowed, penalty)
                owner = np.repeat(np.arange(len(ends)), lengths)
                width = len(model.languages)
                words = np.bincount(owner * width + path, minlength=len(ends) * width).reshape(-1, width)
                chosen = np.where(lengths > 0, words.argmax(axis=1), width)
                share = words.max(axis=1) / np.maximum(lengths, 1)
            else:
                path = np.full(len(head), len(model.languages))
                chosen, share = np.full(len(ends), len(model.languages)), np.zeros(len(ends))
            starts = word_ends - lengths
            spans = [spans_of(path[a:b]) if with_spans else None for a, b in zip(starts, word_ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(names[chosen], pa.string()),
                    pa.array(share.astype(float)),
                    pa.array(
                        spans,
                        pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32())])),
                    ),
                ],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, with_spans: bool = True) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``lang_pred`` holds the most
    words, the first in name order if several do, and ``score`` is its share of all words. Words
    are runs of letters, numbered from 0 in ``spans``. A text that is null or has no letter is
    ``und`` with score 0. ``penalty`` is in units of log-likelihood; about two clear words outweigh it.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _label(model, penalty, with_spans),
        "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,last_word:int>>",
    )
