"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint holds, for each bit, whether most of its shingle hashes have it
set. Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a group is
everything that links reach.

Distances between unrelated fingerprints crowd around 32 bits, where a tree over the whole
fingerprint would copy most rows to both sides of every split. Shards are therefore cut in two
steps, both exact:

1. Of ``max_bits + 2`` blocks of bits, two fingerprints that close share at least two. Each pair
   of blocks deals the distinct fingerprints by the bits they hold there.
2. Within such a shard, the distance to a vantage point deals them into rings. Close fingerprints
   lie in the same ring or across one boundary, so a row near a boundary goes to both sides.

Large rings are split further by vantage-point trees, and only leaves are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.words import blocks
from caseload.operators import connected_components

VANTAGE = 0x5A3C_69F0_0F96_C3A5
RING = 8  # bits of distance that one ring spans
LEAF = 512
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1])).tolist()
    stops = (stops - 1).tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the 64-bit SimHash as a signed integer, for every document."""
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _fingerprints(shingle), docs.select("doc_id", F.lit(0).cast("long").alias("print")).schema
    )


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all ends of the links a-b the least label that they reach."""
    while len(a):
        least = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], least)
        np.minimum.at(labels, labels[b], least)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def link_tree(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, the first position that each reaches through close ones.

    A vantage point splits a set at the median distance from it. By the triangle inequality, a
    close pair lies within one side once each side takes in what is ``max_bits`` beyond the split.
    """
    labels = np.arange(len(prints))
    todo = [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        if len(rows) > LEAF:
            away = np.bitwise_count(prints[rows] ^ prints[rows[0]])
            middle = int(np.median(away))
            inner, outer = rows[away <= middle + max_bits], rows[away > middle]
            if max(len(inner), len(outer)) <= 0.9 * len(rows):
                todo += [inner, outer]
                continue
        for at in range(0, len(rows), LEAF):  # a leaf, or a ball too dense to split
            left = rows[at : at + LEAF]
            for other in range(at, len(rows), LEAF):
                right = rows[other : other + LEAF]
                a, b = np.nonzero(np.bitwise_count(prints[left][:, None] ^ prints[right]) <= max_bits)
                _joined(labels, left[a], right[b])
    return labels


def _links(max_bits: int):
    """Links within shards, which arrive one after the other; each shard gets a spanning star."""

    def close(rows: pd.DataFrame) -> pd.DataFrame:
        shard, prints = rows["shard"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(rows) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(rows)))
        found = []
        pairs = starts[sizes == 2]  # by far the most common shard
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found.append((prints[pairs + 1], prints[pairs]))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = prints[start : start + size]
            labels = link_tree(own, max_bits)
            linked = labels != np.arange(size)
            found.append((own[linked], own[labels[linked]]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["shard"].to_numpy() == batch["shard"].iloc[-1]
            if held and last.all() and held[-1]["shard"].iloc[-1] == batch["shard"].iloc[-1]:
                held.append(batch)
                continue
            yield close(pd.concat([*held, batch[~last]], ignore_index=True))
            held = [batch[last]]
        if held:
            yield close(pd.concat(held, ignore_index=True))

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (the group's smallest id) for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ASCII letters are
    lower-cased, and a text shorter than a shingle is one shingle. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. A row without an id is grouped with its
    like, but never names a group that has another id.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))

    count = max_bits + 2
    edges = [round(64 * i / count) for i in range(count + 1)]
    tables = []
    for number, pair in enumerate(combinations(range(count), 2)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pair)
        tables.append((number, mask - (1 << 64) if mask >> 63 else mask))
    away = F.bit_count(F.col("print").bitwiseXOR(F.lit(VANTAGE)))
    rings = F.array_distinct(F.array(F.floor(away / RING), F.floor(F.greatest(away - max_bits, F.lit(0)) / RING)))
    shares = [F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(m))) for n, m in tables]
    dealt = (
        first.select("print", rings.alias("rings"), F.explode(F.array(*shares)).alias("bits"))
        .select("print", "bits", F.explode("rings").alias("ring"))
        .select("print", F.xxhash64("bits", "ring").alias("shard"))
    )
    links = dealt.repartition("shard").sortWithinPartitions("shard").mapInPandas(_links(max_bits), "a long, b long")
    groups = connected_components(links).withColumnsRenamed({"node": "print", "component": "root"})
    joined = first.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(joined.join(names, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )
