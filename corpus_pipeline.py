"""From raw documents to a training mix: five stages, each written before the next one reads it.

Stages know rows by their place in the files they read, not by ``doc_id``, which may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.decontamination import find_benchmark_text
from caseload.llm.mixing import mix_to_targets
from caseload.llm.pii import find_personal_data, sanitise
from caseload.llm.quality_rules import judge_quality
from caseload.llm.queries import DOMAIN_TARGETS, by_row, labelled_domains
from caseload.llm.simhash_dedup import near_duplicate_groups
from caseload.sources import read_table
from caseload.sources.workspace import work_path


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of :func:`by_row` under their own ids again."""
    return rows.withColumn("doc_id", F.col("own_id")).select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    rows = by_row(docs)
    kept = judge_quality(rows).filter("kept").select("doc_id")
    return _restored(rows.join(kept, "doc_id", "left_semi"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    rows = by_row(docs)
    groups = near_duplicate_groups(rows, shingle=3, max_bits=3).join(rows.select("doc_id", "own_id"), "doc_id")
    first = F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "doc_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _restored(rows.join(kept, "doc_id", "left_semi"), docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold text of a benchmark item."""
    rows = by_row(docs)
    leaks = find_benchmark_text(rows, read_table(spark, sf_dir, "benchmark"))
    return _restored(rows.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti"), docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kind; ``n_chars`` follows the text."""
    rows = by_row(docs)
    clean = _restored(sanitise(rows, find_personal_data(rows)), docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``rate``, how often to draw each document so that domains reach their target shares."""
    rows = by_row(docs)
    keys = rows.select(F.col("own_id").alias("doc_id"), F.col("doc_id").alias("row"))
    labelled = labelled_domains(spark, sf_dir).join(keys, "doc_id").select(F.col("row").alias("doc_id"), "domain")
    rates = mix_to_targets(rows, labelled, DOMAIN_TARGETS)
    return _restored(rows.join(rates.select("doc_id", "rate"), "doc_id"), [*docs.columns, "rate"])


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", remove_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    base = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
