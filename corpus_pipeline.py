"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves its input schema, including any extra columns. This module is part of `worthline.llm`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.llm import bpe, mixing, near_duplicates, secret_scan, toxicity
from worthline.llm.exchange import shuffles_released
from worthline.llm.jobs import SOURCE_WEIGHTS, read_table
from worthline.operators.relational import repartition_if_small
from worthline.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `labels.toxic`. Drops nothing if none are labelled toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(_wrap_document(docs, "text"), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return near_duplicates.deduplicate(
        repartition_if_small(docs), Scratch(spark, "near-duplicates")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` for redacted documents. No rows are dropped."""
    formats = secret_scan.learn_formats(secret_scan.labelled_tokens(docs))
    redacted = secret_scan.redact(_wrap_document(docs, "text"), formats)
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", length)
    return redacted.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights (cycling 5, 2, 1 in source name order), then shuffle."""
    config = mixing.MixConfig(SOURCE_WEIGHTS, whole_documents=True)
    return mixing.mix_documents(docs, config, Scratch(spark, "mix"), shard=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, source, `token_ids`, `n_tokens`, and whether the tokens round-trip to its text."""
    return bpe.encode(
        docs.select("doc_id", "source", "text"), bpe.Tokenizer(), verify=True
    ).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "pipeline")
    with shuffles_released(spark):
        for _, stage in STAGES:
            docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs


def _wrap_document(docs: DataFrame, column: str) -> DataFrame:
    """Select `column` and nest the full row in a `document` struct to avoid collisions with operator-added columns."""
    return docs.select(column, F.struct("*").alias("document"))
