"""Turn raw documents into training tokens: drop toxic texts, boilerplate lines, near-duplicates and benchmark leaks.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory with the labels and benchmark tables.
All stages except the last preserve the input schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from txnrisk.llm import queries
from txnrisk.llm.decontamination import Decontaminator
from txnrisk.llm.line_templates import BoilerplateLineRemover
from txnrisk.llm.near_duplicates import NearDuplicateDetector
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import SUCCESS_MARKER, is_file, scratch_scope, create_temp_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop those it flags. Without labels, keep all rows."""
    return docs.filter(
        queries.fit_toxicity(docs, sf_dir).score(col("text"))
        < queries.TOXICITY_THRESHOLD
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and drop documents left blank. Texts that were already null or blank are kept."""
    return _drop_boilerplate_lines(docs, BoilerplateLineRemover().drop_templates)


def _drop_boilerplate_lines(
    docs: DataFrame, drop_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    cleaned = drop_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    is_unchanged = col("n_lines_dropped") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and blank texts are not clustered.

    Long lines shared by the remaining documents are then kept only in the first one. Removing them earlier would
    reduce a near-duplicate to its edited lines, so it would no longer match the original document.
    """
    return _drop_boilerplate_lines(
        NearDuplicateDetector().drop(docs), BoilerplateLineRemover().drop_passages
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and blank texts are kept."""
    return Decontaminator().drop(docs, SourceTables(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null or blank texts have no tokens."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written under its stage name and read back.

    Without an ``output`` directory, results are kept only until the application exits. With ``resume``, an interrupted
    run on the same data restarts at its first incomplete stage. A stage's intermediate tables are deleted as soon as
    its result is written.
    """
    outputs = Outputs(spark, output or create_temp_dir(spark, "corpus"))
    docs = SourceTables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        resume = resume and is_file(spark, outputs.path(f"{name}/{SUCCESS_MARKER}"))
        if resume:
            docs = spark.read.parquet(outputs.path(name))
        else:
            with scratch_scope():
                docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
