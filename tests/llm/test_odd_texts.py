"""Texts that once ended a job or lost their data: repeated rows, and thousands of joined numbers."""

import hashlib

from caseload.llm.decontamination import find_benchmark_text
from caseload.llm.substring_dedup import remove_repeated_passages


def test_the_first_of_repeated_rows_keeps_its_words(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(7, long), (7, long), (9, f"{long} end"), (7, "short text"), (None, long), (None, long)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 50, 0), (0, 50, 0), (7, 2, 0), (7, 50, 0), (7, 50, 50), (9, 51, 50)]
    assert sum(r.kept_sha256 == hashlib.sha256(long.encode()).hexdigest() for r in got) == 3


def test_benchmark_items_of_every_length_among_joined_numbers(spark):
    items = ["What is the capital of France?", "Trains cover 60 km in 2 hours and 90 km in 3 hours and 120 km in 4 hours", "Why?", "one two three four five six seven"]
    texts = ["1,234:5/" * 20_000, *[f"It says: {item} and so on" for item in items], None, "", "What is the capital of Spain then"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, template string")
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_text(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(1, 5)}
