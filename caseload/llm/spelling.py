"""Spelling variants: words of a corpus that differ in one character, grouped under their usual form.

Two words that differ by one inserted, deleted or replaced character share most of their pairs of
neighbouring letters (bigrams). All bigrams are ordered from rare to frequent, and each word has

* a *prefix*: its three rarest bigrams, and those as rare as the third;
* two *pivots*: bigrams of the prefix that don't overlap and are rarest together, chosen by
  dynamic programming over their positions.

One edit can't touch both pivots, so of two near words the one whose prefix ends earlier has a
pivot in the other's prefix. The edit lies on one side of that pivot. On the other side the words
are equal, which fixes the pivot's position from the start or from the end; and of the side with
the edit, one half is equal too. Pivots meet prefixes by a hash of the bigram and these equal
parts, so that few words meet, and those are compared.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.words import blocks

# Different words counted together before they leave a task.
_HELD_WORDS = 300_000
_LETTERS = 256  # words are compared as Latin-1, one byte per character

# Latin-1 bytes to lower-case A-Z, letters (a-z, and 0xC0 upwards) kept and all others blank.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _counts(alter):
    """Count words over many texts; ``alter`` may change some of the different words of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held: Counter = Counter()
        for batch in blocks(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = text.encode("latin-1", "replace").translate(_TO_WORDS).split()
                held.update(words)
                changed = alter(doc_id, set(words)) if alter else {}
                if changed:
                    times = Counter(words)
                    for word, other in changed.items():
                        held[word] -= times[word]
                        held[other] += times[word]
            if len(held) > _HELD_WORDS:
                yield emit()
                held.clear()
        yield emit()

    return run


def drop_letters(every: int):
    """Misspell one in ``every`` words of a text by a letter, chosen by a checksum of its id and the word."""

    def alter(doc_id: int, words: set[bytes]) -> dict[bytes, bytes]:
        start = zlib.crc32(f"{doc_id}:".encode())
        changed = {}
        for word in words:
            code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if code % every == 0:
                at = code % len(word)
                changed[word] = word[:at] + word[at + 1 :]
        return changed

    return alter


def count_words(docs: DataFrame, least_length: int = 5, least_times: int = 3, alter=None) -> DataFrame:
    """``word`` and ``n``, its occurrences over all texts, for words long and frequent enough.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. ``docs``
    needs ``doc_id`` and ``text``; null texts have no words.
    """
    texts = docs.select("doc_id", F.col("text").cast("string")).filter("text is not null")
    counted = texts.mapInArrow(_counts(alter), "word string, n long").filter(F.length("word") >= least_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_times)


def _grams(words: list[str]) -> np.ndarray:
    """Bigram codes of words of one length, one row per word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.int32)
    return letters[:, :-1] * _LETTERS + letters[:, 1:]


def _by_length(words: pd.Series) -> Iterator[np.ndarray]:
    yield from words.groupby(words.str.len()).indices.values()


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_LETTERS**2, np.int64)
    for rows in batches:
        for at in _by_length(rows["word"]):
            total += np.bincount(_grams(rows["word"].iloc[at].tolist()).ravel(), minlength=len(total))
    found = np.flatnonzero(total)
    yield pd.DataFrame({"gram": found, "n": total[found]})


def choose_pivots(rank: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Positions of the two usable bigrams per row that don't overlap and have the least total rank."""
    cost = np.where(usable, rank, np.inf)
    n, width = cost.shape
    least = cost[:, 0].copy()  # the best first pivot that ends before the second begins
    where = np.zeros(n, np.int64)
    best = np.full(n, np.inf)
    pair = np.zeros((n, 2), np.int64)
    for at in range(2, width):
        if at > 2:
            nearer = cost[:, at - 2] < least
            least, where = np.where(nearer, cost[:, at - 2], least), np.where(nearer, at - 2, where)
        better = cost[:, at] + least < best
        best = np.where(better, cost[:, at] + least, best)
        pair[better] = np.column_stack((where, np.full(n, at)))[better]
    return pair


def _part_hashes(letters: np.ndarray):
    """A function that hashes stretches of the words, given by row, start and end."""
    n, width = letters.shape
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(width, base))), dtype=np.uint64)
    sums = np.zeros((n, width + 1), np.uint64)
    for at in range(width):
        sums[:, at + 1] = sums[:, at] * base + letters[:, at] + np.uint64(1)
    return lambda row, start, end: sums[row, end] - sums[row, start] * powers[end - start]


def _equal_parts(letters: np.ndarray, row: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys that a word shares with every near word that has the bigram at ``place``; with the rows they are for.

    The edit lies in the ``rest`` before or after the bigram. Where the longer of two such rests has
    ``size`` letters, either its first half is equal in both or its last letters are.
    """
    part = _part_hashes(letters)
    width = np.full(len(row), letters.shape[1])
    zero = np.zeros(len(row), np.int64)
    for side, (same, rest) in enumerate((((zero, place + 2), (place + 2, width)), ((place, width), (zero, place)))):
        start, end = rest
        equal = part(row, *same)
        for more in (0, 1):
            size = end - start + more
            half = size // 2
            for last, length in enumerate((half, size - half)):
                use = np.flatnonzero((size > 0) & (length <= end - start))
                at = (end - length if last else start)[use]
                key = equal[use]
                for code in (part(row[use], at, at + length[use]), (size[use] * 4 + side * 2 + last).astype(np.uint64)):
                    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + code
                yield use, key.view(np.int64)


def _keys(ranks: np.ndarray):
    """One row for each key of the prefix of each word; ``pivot`` tells those of its pivots."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in _by_length(rows["word"]):
                words = rows["word"].iloc[at].to_numpy()
                grams = _grams(words.tolist())
                rank = ranks[grams]
                last = np.sort(rank, axis=1)[:, min(2, rank.shape[1] - 1)]
                usable = rank <= last[:, None]
                pivots = np.zeros(usable.shape, bool)
                np.put_along_axis(pivots, choose_pivots(rank, usable), True, axis=1)
                row, place = np.nonzero(usable)
                letters = np.column_stack((grams // _LETTERS, grams[:, -1] % _LETTERS)).astype(np.uint64)
                n = rows["n"].to_numpy()[at]
                for use, key in _equal_parts(letters, row, place):
                    of = row[use]
                    yield pd.DataFrame({"key": key, "word": words[of], "n": n[of], "last": last[of], "pivot": pivots[of, place[use]]})

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` that differ by exactly one character, both ways round, with ``n`` of the other.

    ``words`` has different words of four letters or more in ``word``, and ``n``.
    """
    # At most one row per pair of letters, however large the corpus is.
    grams = words.mapInPandas(_gram_counts, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).orderBy("n", "gram").toPandas()
    ranks = np.zeros(_LETTERS**2, np.int32)
    ranks[grams["gram"].to_numpy(np.int64)] = np.arange(len(grams))
    keys = words.mapInPandas(_keys(ranks), "key long, word string, n long, last int, pivot boolean")
    a, b = keys.filter("pivot").alias("a"), keys.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last")) & (F.col("a.word") != F.col("b.word")))
    ends = [F.struct(F.col(f"{side}.word").alias("word"), F.col(f"{side}.n").alias("n")) for side in "ab"]
    pairs = met.filter(F.levenshtein("a.word", "b.word", 1) == 1).select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).distinct()
    both = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p")
    return pairs.select(both).select("p.x.word", F.col("p.y.word").alias("other"), "p.y.n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to; every pass doubles how far a word sees.

    Each form is at least twice as frequent as the word, so chains are short and have no loops.
    """
    seen = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = seen.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = seen.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if seen.filter("moved").isEmpty():
            return seen.select("word", "root")
        seen = seen.drop("moved")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Each word with its usual ``form`` and the ``root`` that forms lead to.

    ``words`` has different words in ``word`` and their frequency ``n``. The form is the most
    frequent word that differs in one character, if it is at least ``ratio`` times as frequent; of
    equally frequent ones the first in character order. Without one ``form`` and ``form_n`` are
    null and ``root`` is the word. ``n_near`` counts all words that differ in one character.
    """
    words = words.select("word", "n").checkpoint()
    first = F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("first")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    known = words.join(near, "word", "left").checkpoint()
    usual = -F.col("first.less") >= ratio * F.col("n")
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("first.other")).alias("form"), F.when(usual, -F.col("first.less")).alias("form_n")
    )
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
