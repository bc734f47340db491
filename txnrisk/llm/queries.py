"""Queries of the form (spark, data_dir) that apply each corpus operator to its full source table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from txnrisk.llm.bpe import BytePairCodec
from txnrisk.llm.decontamination import Decontaminator
from txnrisk.llm.language_model import LanguageModelScorer
from txnrisk.llm.line_templates import BoilerplateLineRemover
from txnrisk.llm.main_text import extract_main_text
from txnrisk.llm.near_duplicates import NearDuplicateDetector
from txnrisk.llm.personal_data import detect_pii_spans
from txnrisk.llm.similar_vectors import EmbeddingDeduplicator
from txnrisk.llm.toxicity import ToxicityModel, ToxicityTrainer
from txnrisk.llm.warc import WarcWriter, read_warc
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import new_scratch_path

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
# PII types that get their own count column and are included in the digest.
CORE_PII_TYPES = ("email", "ip", "card", "phone")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.8 on four-word shingles) and flag the one to keep."""
    return NearDuplicateDetector(shingle_words=4).groups(
        SourceTables(spark, data_dir).read("documents")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest for the core PII types."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = SourceTables(spark, data_dir).read("documents")
    return docs.select("doc_id", detect_pii_spans(col("text")).alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*CORE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        array_join(col("found.score").cast("array<string>"), ",").alias("scores"),
    )


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled rows of ``docs``, holding out a third of the labels for evaluation."""
    labels = SourceTables(docs.sparkSession, data_dir).read("labels")
    return ToxicityTrainer().fit(docs, labels.filter(~_is_in_fold(1, of=3)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether it was held out of training."""
    docs = SourceTables(spark, data_dir).read("documents")
    score = fit_toxicity(docs, data_dir).score(col("text"))
    scored = docs.select(
        "doc_id", _is_in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label (cosine similarity >= 0.93) and flag the one to keep."""
    return EmbeddingDeduplicator().groups(
        SourceTables(spark, data_dir).read("embeddings"), within="label"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 6/7 of the corpus. High bits per byte means low quality."""
    return LanguageModelScorer().score(
        SourceTables(spark, data_dir).read("documents"), held_out=_is_in_fold(2, of=7)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    texts = extract_main_text(SourceTables(spark, data_dir).read("pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    cleaned = BoilerplateLineRemover().drop_recurring(
        SourceTables(spark, data_dir).read("documents")
    )
    return cleaned.select("doc_id", "text", "n_lines_dropped")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    output = output or new_scratch_path(spark, "warc")
    WarcWriter().write(SourceTables(spark, data_dir).read("pages"), output)
    return read_warc(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    codec = BytePairCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return codec.round_trip(docs).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests for comparing tokenizations."""
    return tokenize_documents(
        SourceTables(spark, data_dir).read("documents"), tokenizer_dir
    ).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the number of matched items and the similarity score."""
    tables = SourceTables(spark, data_dir)
    matches = Decontaminator().matches(
        tables.read("documents"), tables.read("benchmark")
    )
    return matches.select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        "similarity",
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
