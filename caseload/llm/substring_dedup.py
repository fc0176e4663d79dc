"""Removal of word sequences that a corpus has already shown.

A window of ``window`` words is a repeat if the same words also start earlier: in a document
with a smaller id, or earlier in the same one. Every word that a repeat covers is removed;
windows are judged on the input, not on what is left of it.

Documents are not compared with each other. Each window belongs to an *anchor*, the smallest
hash of the three-word runs inside it, so equal windows have equal anchors wherever they
stand. Consecutive windows with one anchor form a passage.

1. Passages whose anchor occurs once cannot hold a repeat. One narrow shuffle of anchor hashes
   leaves the others, about as many as the corpus has repeated text.
2. The remaining passages meet by anchor. Each shard of them gets a compressed FM-index; a
   backward search gives, for every window, whether its match reaches the full length and
   where the first one starts.
3. What was found goes back to the documents by id.

Passages repeated within a block of input are collapsed before either shuffle, so text that a
third of all documents share arrives once per block, not once per document. Around such text,
and around frequent phrases, many different windows have one anchor. A sample of the documents
tells these anchors, and their windows meet by a hash of all their words instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseload.llm.fm_index import seen_earlier
from caseload.llm.words import blocks, window_codes, word_codes

# An index is built once this many words are together, at the next change of anchor.
SHARD_WORDS = 500_000

_ANCHORS = "anchor long, known boolean, doc_id long, first int"
_PASSAGES = "anchor long, doc_id long, first int, last int, words binary"
_NO_ID = -(2**63)  # stands for a missing id, so that both joins see one plan and share its shuffle
_REPEATS = "doc_id long, first int, last int"
_KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _passages(texts: list[bytes | None], window: int) -> tuple[np.ndarray, ...]:
    """Codes of all words, then text number, first and last window and anchor of each passage.

    The last array tells which passages may repeat a window within themselves.
    """
    codes, ends = word_codes(texts)
    starts = np.concatenate(([0], ends[:-1]))
    if len(codes) < window:
        none = np.zeros(0, np.int64)
        return codes, starts, none, none, none, none, none.astype(bool)
    size = min(3, window)
    runs = least = window_codes(codes, size)
    width, reach = window - size + 1, 1
    while reach < width:  # minimum over ever wider stretches
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(texts)), ends - starts)[: len(least)]
    whole = np.arange(len(least)) + window <= ends[text] if len(least) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (least[at[1:]] != least[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    first = at[new]
    last = at[np.append(new[1:], True)] if len(at) else at
    near = np.zeros(len(runs), bool)
    for lag in range(1, min(width, len(runs))):
        near[:-lag] |= runs[:-lag] == runs[lag:]
    count = np.concatenate(([0], np.cumsum(near)))
    loops = (last - first >= width) | (count[last + 1] > count[first])
    return codes, starts, text[first], first, last, least[first].view(np.int64), loops


def _bytes_of(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].to_pylist()


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            _, starts, text, first, _, anchor, loops = _passages(_bytes_of(batch), window)
            _, where, which, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            known = (times[which] > 1) | loops
            witness = np.zeros(len(anchor), bool)  # tells other blocks of this one's anchors, once each
            witness[where] = True
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(witness, anchor, ids[text] * 31 + first)),
                    pa.array(np.where(witness, known, None).astype(object), pa.bool_()),
                    pa.array(ids[text]),
                    pa.array((first - starts[text]).astype(np.int32)),
                ],
                ["anchor", "known", "doc_id", "first"],
            )

    return run


def _slices(codes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Stretches of ``codes`` as a binary column of 32-bit words."""
    lengths = stop - first
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - lengths), lengths)
    data = (codes[at] >> np.uint64(32)).astype(np.uint32)
    offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _sampled_passages(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            codes, _, _, first, last, anchor, _ = _passages(_bytes_of(batch), window)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), _slices(codes, first, last + window)], ["anchor", "words"])

    return run


def _crowded_anchors(docs: DataFrame, window: int, most: int) -> np.ndarray:
    """Anchors of about ``most`` different passages or more, estimated from some of the documents."""
    step = max(1, most // 64)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).mapInArrow(_sampled_passages(window), "anchor long, words binary")
    counts = sample.select("anchor", F.xxhash64("words").alias("passage")).distinct().groupBy("anchor").count()
    return np.array([row.anchor for row in counts.filter(F.col("count") >= max(1, most // step)).collect()], np.int64)


def _shared_passages(window: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            codes, starts, text, first, last, anchor, _ = _passages(_bytes_of(batch), window)
            spans = batch["spans"]
            owner = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            wanted = starts[owner] + spans.flatten().to_numpy(zero_copy_only=False)
            keep = np.isin(first, wanted)
            text, first, last, anchor = text[keep], first[keep], last[keep], anchor[keep]
            alone = np.isin(anchor, crowded)
            if alone.any():  # each window becomes a passage of its own
                times = np.where(alone, last - first + 1, 1)
                row = np.repeat(np.arange(len(first)), times)
                text, alone = text[row], alone[row]
                first = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                last = np.where(alone, first, last[row])
                anchor = np.where(alone, window_codes(codes, window).view(np.int64)[first], anchor[row])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor),
                    pa.array(ids[text]),
                    pa.array((first - starts[text]).astype(np.int32)),
                    pa.array((last - starts[text]).astype(np.int32)),
                    _slices(codes, first, last + window),
                ],
                ["anchor", "doc_id", "first", "last", "words"],
            )

    return run


def _find(rows: pd.DataFrame, window: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Repeats among passages, and the windows that were met here first."""
    rows = rows.sort_values(["doc_id", "first"], ignore_index=True)
    copies = rows.duplicated(["anchor", "words"])  # one of several equal passages is indexed
    repeats = [rows.loc[copies, ["doc_id", "first", "last"]]]
    rows = rows[~copies].reset_index(drop=True)
    words = np.frombuffer(b"".join(rows["words"]), np.uint32)
    ends = np.cumsum(rows["words"].str.len().to_numpy(np.int64) // 4)
    starts = np.concatenate(([0], ends[:-1]))
    again = seen_earlier(words, ends, window)
    owner = np.repeat(np.arange(len(rows)), ends - starts)
    inside = np.arange(len(words)) + window <= ends[owner]
    # Cut passages into stretches of windows that are repeats and stretches that are not.
    at = np.flatnonzero(inside)
    new = np.ones(len(at), bool)
    new[1:] = (owner[at[1:]] != owner[at[:-1]]) | (again[at[1:]] != again[at[:-1]])
    first, last = at[new], at[np.append(new[1:], True)] if len(at) else at
    base = rows["first"].to_numpy()[owner[first]] - starts[owner[first]]
    out = pd.DataFrame(
        {"doc_id": rows["doc_id"].to_numpy()[owner[first]], "first": base + first, "last": base + last, "again": again[first]}
    )
    repeats.append(out.loc[out["again"], ["doc_id", "first", "last"]])
    fresh = out[~out["again"]].assign(
        anchor=rows["anchor"].to_numpy()[owner[first[~again[first]]]],
        words=[words[a : b + window].tobytes() for a, b in zip(first[~again[first]], last[~again[first]])],
    )
    return pd.concat(repeats), fresh[["anchor", "doc_id", "first", "last", "words"]]


def _repeats(window: int, shard_words: int):
    """Search shards of passages that arrive in order of their anchor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["words"].str.len().sum()) // 4
            if size < shard_words:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]  # more of it may follow
            if not open_anchor.all():
                found, _ = _find(rows[~open_anchor], window)
                yield found
                rows = rows[open_anchor]
            if int(rows["words"].str.len().sum()) // 4 >= shard_words // 2:
                found, rows = _find(rows, window)  # keep one of each window and go on
                yield found
            held, size = [rows], int(rows["words"].str.len().sum()) // 4
        if held:
            yield _find(pd.concat(held, ignore_index=True), window)[0]

    return run


def _collapsed(window: int):
    """Drop passages equal to an earlier one of the same block, and report them as repeats."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.sort_values(["doc_id", "first"], ignore_index=True)
            copies = rows.duplicated(["anchor", "words"])
            rows.loc[copies, "words"] = None
            rows.loc[copies, "anchor"] = rows.loc[copies, "doc_id"]
            yield rows

    return run


def _cut(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            totals, removed, digests, texts = [], [], [], []
            for text, spans in zip(_bytes_of(batch), batch["spans"].to_pylist()):
                words = (text or b"").split()
                if spans:
                    edge = np.zeros(len(words) + 1, np.int64)
                    edges = np.array([(s["first"], s["last"] + window) for s in spans])
                    np.add.at(edge, edges[:, 0], 1)
                    np.add.at(edge, edges[:, 1], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                else:
                    kept = words
                left = b" ".join(kept)
                totals.append(len(words))
                removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(left).hexdigest())
                texts.append(left.decode("utf-8", "replace") if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(totals, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(texts, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def _meeting_passages(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Passages that may hold a repeat, with the ``anchor`` by which they meet."""
    known_docs = docs.filter(F.col("doc_id") != _NO_ID)
    crowded = _crowded_anchors(known_docs, window, max(1, shard_words // (2 * window)))
    anchors = known_docs.mapInArrow(_anchors(window), _ANCHORS)
    shared = (
        anchors.withColumn("times", F.count("*").over(Window.partitionBy("anchor")))
        .filter("known is null or known or times > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("first").alias("spans"))
    )
    return (
        docs.join(shared, "doc_id")
        .mapInArrow(_shared_passages(window, crowded), _PASSAGES)
        .mapInPandas(_collapsed(window), _PASSAGES)
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, with_text: bool = True, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """One row per document: word counts, the words left over, and their SHA-256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows that share an id count
    as texts that follow each other, so the first of two equal ones keeps its words. A null or
    blank text has no words, and a row without an id keeps all of its words and is compared with
    none. Texts shorter than ``window`` words are kept whole. ``with_text=False`` leaves
    ``kept_text`` null where only the counts and the digest are wanted.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary"))
    known = F.col("doc_id") != _NO_ID
    shared = docs.filter(known).groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1")
    own = None
    if not shared.isEmpty():  # number the rows in the order of their ids
        order = docs.withColumnRenamed("doc_id", "own_id").orderBy("own_id", F.monotonically_increasing_id())
        docs = order.withColumn("doc_id", F.when(F.col("own_id") == _NO_ID, _NO_ID).otherwise(F.monotonically_increasing_id())).checkpoint()
        own, docs = docs.filter(known).select("doc_id", "own_id"), docs.drop("own_id")
    dealt = _meeting_passages(docs, window, shard_words).repartition("anchor").sortWithinPartitions("anchor")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pending(found: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                copies = rows["words"].isna()
                found.append(rows.loc[copies, ["doc_id", "first", "last"]])
                yield rows[~copies]

        found: list[pd.DataFrame] = []
        for repeats in _repeats(window, shard_words)(pending(found)):
            yield repeats
            yield from found
            found.clear()
        yield from found

    repeats = (
        dealt.mapInPandas(search, _REPEATS)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    kept = docs.join(repeats, "doc_id", "left").mapInArrow(_cut(window, with_text), _KEPT)
    if own is not None:
        kept = kept.join(own, "doc_id", "left").withColumn("doc_id", F.col("own_id")).drop("own_id")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
