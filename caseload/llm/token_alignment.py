"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into stretches of bytes. Where both cut at the same byte, a group of
tokens ends; tokens of one group are linked. Counting in how many documents two token ids are
linked tells which ids stand for each other.

Groups are found by pointer jumping. Every token points to the overlapping token, its own or the
other tokenizer's, that reaches farthest to the right. All pointers are then replaced by the
pointers of their targets, again and again, until they stay: each token now points to the last
token of its group. This takes as many steps as the logarithm of the longest group, for all texts
of a batch at once.

Neither tokenizer joins a word to the blank after it, so texts are cut there, and a stretch that
comes again within a task is not encoded again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.words import blocks
from caseload.sources.workspace import work_path

# Pairs of token ids whose counts every task may hold, 16 bytes each. Counts of rarer pairs are joined.
HELD_PAIRS = 1_000_000
# Bytes of text handled together: their tokens and links take about a hundred times as much memory.
_TEXT_BYTES = 2_000_000
# Stretches encoded at once, and characters of different stretches that a task remembers.
_ENCODED = 10_000
_REMEMBERED = 2_000_000
_CUT = re.compile(r"(?<=\S)(?= +\S)")

_GROUPED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _unescaped() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE (A) and a sentence-piece BPE (B), loaded in each process on first use.

    They travel as the contents of their files, so executors need no copies of these. All tasks of
    a process share one object: loading takes over a hundred megabytes that are not all given back.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as file:
            self.byte_level = file.read()
        with open(piece_file, "rb") as file:
            self.pieces = file.read()

    def __reduce__(self):
        return _of_process, (self.byte_level, self.pieces)

    @cached_property
    def a(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True  # their names in a text are plain text
        return tokenizer

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        code = _unescaped()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        return [bytes(code[c] for c in t) if all(c in code for c in t) else t.encode() for t in tokens]

    @cached_property
    def bytes_b(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers. Stretches start with a blank, which B adds by itself."""
        a = self.a.encode_batch_fast(stretches, add_special_tokens=False)
        return [x.ids for x in a], self.b.encode([s[1:] for s in stretches], num_threads=1)


@lru_cache(maxsize=1)
def _of_process(byte_level: str, pieces: bytes) -> Tokenizers:
    tokenizers = Tokenizers.__new__(Tokenizers)
    tokenizers.byte_level, tokenizers.pieces = byte_level, pieces
    return tokenizers


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the number of the B token that ends its group.

    Both lists hold the ends of consecutive tokens that cover the same bytes. Tokens are numbered
    A first. Among tokens that end together B's counts as the farther one.
    """
    n = len(ends_a)
    # The token of the other side that holds the last byte of a token reaches at least as far.
    over_a = n + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = n + np.arange(len(ends_b))
    points = np.concatenate((over_a, np.where(ends_a[over_b] > ends_b, over_b, own))) if n else own
    while True:
        further = points[points]
        if (further == points).all():
            return points[:n] - n, points[n:] - n
        points = further


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the length of each."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of stretches, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class _Stretches:
    """What is known of the different stretches met so far: counts, groups as text, and linked pairs."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.width = len(tokenizers.bytes_b)
        self.length_a = np.array([len(t) for t in tokenizers.bytes_a])
        self.length_b = np.array([len(t) for t in tokenizers.bytes_b])
        self.marked = [f"{i}{mark}" for i in range(max(len(self.length_a), self.width)) for mark in ",|;"]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str | None] = []  # none where the tokens don't give back the text
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A, of B, groups, and links
        self.first = np.zeros(1, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def learn(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts and linked pairs of new stretches."""
        ids_a, ids_b = self.tokenizers.encode(stretches)
        good = self._given_back(stretches, ids_a, ids_b)
        if not all(good):
            ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, good)] for ids in (ids_a, ids_b))
        a, n_a = _flat(ids_a)
        b, n_b = _flat(ids_b)
        group_a, group_b = last_of_group(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        ends = np.flatnonzero(group_b == np.arange(len(b)))  # one for each group
        in_a, in_b = np.bincount(group_a, minlength=len(b))[ends], np.bincount(group_b, minlength=len(b))[ends]
        owner = np.repeat(np.arange(len(stretches)), n_b)[ends]
        counts = np.column_stack((n_a, n_b, np.bincount(owner, minlength=len(stretches)), np.bincount(owner, in_a * in_b, len(stretches)).astype(np.int64)))
        # Every A token of a group with every B token of it.
        of_group = np.repeat(np.arange(len(ends)), in_a)
        times = in_b[of_group]
        pairs = np.repeat(a, times) * self.width + b[_spread((np.cumsum(in_b) - in_b)[of_group], times)]

        # A's tokens of a group, then B's, each with the mark that follows it.
        stops_a, stops_b = np.cumsum(in_a), np.cumsum(in_b)
        written = np.zeros(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[stops_a - 1], mark_b[stops_b - 1] = 1, 2
        written[np.arange(len(a)) + np.repeat(stops_b - in_b, in_a)] = a * 3 + mark_a
        written[np.arange(len(b)) + np.repeat(stops_a, in_b)] = b * 3 + mark_b
        texts = list(map(self.marked.__getitem__, written.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(texts[i:j]) if ok else None for ok, i, j in zip(good, [0, *stops], stops)]
        return counts, pairs

    def _given_back(self, stretches: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> list[bool]:
        """Whether the tokens of both sides make up each stretch; looked at one by one only if some don't."""
        texts = [s.encode() for s in stretches]
        sides = ((ids_a, self.tokenizers.bytes_a), (ids_b, self.tokenizers.bytes_b))
        sizes = list(map(len, texts))
        whole = b"".join(texts)
        if all(
            b"".join(map(table.__getitem__, chain.from_iterable(ids))) == whole and [sum(map(len, map(table.__getitem__, x))) for x in ids] == sizes
            for ids, table in sides
        ):
            return [True] * len(texts)
        return [all(b"".join(map(table.__getitem__, ids[i])) == text for ids, table in sides) for i, text in enumerate(texts)]

    def numbers(self, texts: list[list[str]]) -> list[list[int]]:
        """The numbers of all stretches, new ones included."""
        new = [s for s in dict.fromkeys(s for text in texts for s in text) if s not in self.number]
        if new:
            self.characters += sum(map(len, new))
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            learned = [self.learn(new[i : i + _ENCODED]) for i in range(0, len(new), _ENCODED)]
            counts = np.concatenate([counts for counts, _ in learned])
            self.counts = np.concatenate((self.counts, counts))
            self.pairs = np.concatenate((self.pairs, *[pairs for _, pairs in learned]))
            self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(counts[:, 3])))
        return [[self.number[s] for s in text] for text in texts]


def _grouped(tokenizers: Tokenizers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Stretches(tokenizers)
        for batch in blocks(batches, size=_TEXT_BYTES):
            texts = [_CUT.split(" " + t) if t else [] for t in batch["text"].to_pylist()]
            numbers = known.numbers(texts)
            groups = [[known.groups[i] for i in text] for text in numbers]
            numbers = [[] if None in g else n for g, n in zip(groups, numbers)]
            digests = [hashlib.sha256("".join(g)[:-1].encode()).hexdigest() if n else "" for g, n in zip(groups, numbers)]
            at, sizes = _flat(numbers)
            owner = np.repeat(np.arange(len(batch)), sizes)
            totals = np.zeros((len(batch), 4), np.int64)
            np.add.at(totals, owner, known.counts[at])
            links = known.counts[at, 3]
            pairs = known.pairs[_spread(known.first[at], links)]
            by_text = np.lexsort((pairs, np.repeat(owner, links)))
            pairs, owner = pairs[by_text], np.repeat(owner, links)[by_text]
            new = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1]))) if len(pairs) else np.zeros(0, bool))
            times = np.diff(np.append(new, len(pairs))).astype(np.int32)
            stops = np.searchsorted(owner[new], np.arange(len(batch)), side="right").tolist()
            starts = [0, *stops[:-1]]
            pairs = pairs[new]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"], batch["doc_id"], *[pa.array(totals[:, i]) for i in range(4)], pa.array(digests),
                    pa.array([pairs[i:j].tobytes() for i, j in zip(starts, stops)], pa.binary()),
                    pa.array([times[i:j].tobytes() for i, j in zip(starts, stops)], pa.binary()),
                ],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
            )
            if known.characters > _REMEMBERED:
                known.clear()

    return run


def _documents_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each pair is linked."""
    for batch in blocks(batches, "pairs"):
        pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _summed(width: int, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, complete: bool):
    """Add up the counts of held pairs; pairs that are not held leave as ``rest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "pairs"):
            owner = np.repeat(np.arange(len(batch)), [len(x) // 8 for x in batch["pairs"].to_pylist()])
            asked = np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64)
            times = np.frombuffer(b"".join(batch["times"].to_pylist()), np.int32)
            at = np.minimum(np.searchsorted(pairs, asked), max(0, len(pairs) - 1))
            held = pairs[at] == asked if len(pairs) else np.zeros(len(asked), bool)
            n = np.where(held, counts[at], 0) if len(pairs) else np.zeros(len(asked), np.int64)
            top = held & (n == best[asked // width])
            sums = [np.bincount(owner, weights, len(batch)).astype(np.int64) for weights in (times * top, times * n)]
            rest = [None] * len(batch)
            if not complete:
                for i in np.unique(owner[~held]):
                    mine = np.flatnonzero((owner == i) & ~held)
                    rest[i] = [{"pair": int(asked[j]), "times": int(times[j])} for j in mine]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in _KEPT], pa.array(sums[0]), pa.array(sums[1]), pa.array(rest, _REST)], [*_KEPT, "n_best", "count_sum", "rest"]
            )

    return run


_KEPT = ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_REST = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())]))
_SUMMED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, rest array<struct<pair:long,times:int>>"


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, held_pairs: int = HELD_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Alignment of each document, and the table of linked token ids.

    The first result has one row per row of ``docs``, which needs ``doc_id`` and ``text``: tokens of
    both tokenizers (``n_a``, ``n_b``), groups, links, a digest of the groups, ``n_best`` (links to
    the id that most documents link with the token of A, ties included) and ``count_sum`` (the
    document counts of all links). Texts that are null or empty, or that either tokenizer does not
    give back byte by byte, have no tokens. The second has ``id_a``, ``id_b`` and ``documents``.

    Repeated rows are documents of their own. Counts of the ``held_pairs`` most frequent pairs at
    most travel to the tasks; those of all others are joined to the documents that hold them.
    """
    spark = docs.sparkSession
    width = tokenizers.b.get_piece_size()
    path = work_path(spark, "alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(_grouped(tokenizers), _GROUPED).write.option("compression", "zstd").parquet(path)
    grouped = spark.read.parquet(path)

    counts = grouped.select("pairs").mapInArrow(_documents_per_pair, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    id_a = F.floor(F.col("pair") / width).cast("int")
    # One row per id of A and one per power of two: small however many pairs there are.
    most = counts.groupBy(id_a.alias("id_a")).agg(F.max("n").alias("n")).toPandas()
    best = np.zeros(max(len(tokenizers.bytes_a), 1), np.int64)
    best[most["id_a"].to_numpy(np.int64)] = most["n"]
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).orderBy(F.desc("power")).collect()
    least, held = None, 0
    for size in sizes:
        held += size.pairs
        if held > held_pairs:
            break
        least = 2**size.power
    common = counts.filter(F.col("n") >= (least if least is not None else F.lit(None))).orderBy("pair").toPandas()
    complete = held <= held_pairs
    summed = grouped.mapInArrow(_summed(width, common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64), best, complete), _SUMMED)
    if not complete:
        summed = summed.checkpoint()
        rare = summed.select("row", F.inline("rest")).join(counts, "pair")
        top = rare.join(F.broadcast(spark.createDataFrame(most).withColumnRenamed("n", "best")), id_a == F.col("id_a"))  # an id of A each
        sums = top.groupBy("row").agg(
            F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
        )
        summed = summed.join(sums, "row", "left").withColumns(
            {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))}
        )
    linked = counts.select(id_a.alias("id_a"), (F.col("pair") % width).cast("int").alias("id_b"), F.col("n").alias("documents"))
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), linked
