"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder, runs its operator with production parameters
over the whole table, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.decontamination import find_benchmark_text
from caseload.llm.language_id import identify_languages, learn_languages
from caseload.llm.license_scan import scan_licenses
from caseload.llm.mixing import mix_to_targets
from caseload.llm.pii import PATTERNS, TERM, find_personal_data
from caseload.llm.quality_rules import judge_quality
from caseload.llm.simhash_dedup import near_duplicate_groups
from caseload.llm.spelling import count_words, drop_letters, group_variants
from caseload.llm.substring_dedup import remove_repeated_passages
from caseload.llm.token_alignment import Tokenizers, align_tokens
from caseload.llm.toxicity import score_toxicity
from caseload.sources import read_table


def by_row(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with a key of each row as ``doc_id`` and the former one as ``own_id``.

    The key is a hash of the row's place in its file, so every scan of the same files finds the
    same one, also for repeated rows and rows without an id.
    """
    return docs.withColumns({"own_id": F.col("doc_id"), "doc_id": F.xxhash64("_metadata.file_path", "_metadata.row_index")})


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left of each document once every 20-word sequence seen earlier is removed."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeated_passages(docs, window=20, with_text=False).drop("kept_text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document: 3-word shingles, 3 bits."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for each document."""
    return judge_quality(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them.

    ``held_out`` marks the documents, chosen by a checksum of their id, that were not learned from.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, model, with_spans=False).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents: one row per line that holds one, with its family."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark text, also reworded by other names and numbers: one row per pair."""
    return find_benchmark_text(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind and the places of all spans.

    ``base_sha256`` is the digest of the spans found by pattern, without revealing terms.
    """
    docs = by_row(read_table(spark, sf_dir, "documents")).select("doc_id", "own_id", "text")
    found = docs.select("doc_id", "own_id").join(find_personal_data(docs), "doc_id", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,order:int,stop:int,kind:string>>"))

    def listed(rows):
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    counts = [F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    values = F.filter(spans, lambda s: s["kind"] != TERM)
    return found.select(F.col("own_id").alias("doc_id"), *counts, F.sha2(listed(values), 256).alias("base_sha256"), listed(spans).alias("spans"))


# Shares of tokens that training should see: good prose, poor text, and toxic text.
DOMAIN_TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}


def labelled_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain of each labelled document."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    return read_table(spark, sf_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to draw each document so that the domains reach their target shares of tokens."""
    return mix_to_targets(read_table(spark, sf_dir, "documents"), labelled_domains(spark, sf_dir), DOMAIN_TARGETS)


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how well their ids agree.

    ``tokenizer_dir`` holds both vocabularies and defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, sf_dir, "documents"), tokenizers)[0]


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of all documents with their usual form: one letter apart and at least twice as frequent.

    One in 97 words of a document loses a letter first, so that the corpus has misspellings to find.
    """
    return group_variants(count_words(read_table(spark, sf_dir, "documents"), alter=drop_letters(97)))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents, chosen by a checksum of their id, that were not learned from.
    Those with a score of 0.7 or more are ``predicted`` to be toxic.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labelled = docs.filter(~held_out).join(read_table(spark, sf_dir, "labels"), "doc_id").select("text", "toxic")
    scores = score_toxicity(docs, labelled)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
