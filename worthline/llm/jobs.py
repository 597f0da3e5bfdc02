"""Jobs that run each operator on a full table from an input folder and return a result small enough to compare.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.llm import (
    bpe,
    language,
    mixing,
    near_duplicates,
    neighbours,
    ngram_model,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from worthline.llm.frames import as_text
from worthline.operators.relational import skew_safe_join, repartition_if_small
from worthline.sources.scratch import Scratch, resolve_output_folder

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 20
QUERY_EVERY = 20

# Storage overhead of a document's ID, on top of its text.
_ID_BYTES = 8


def read_table(
    spark: SparkSession, folder: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a Parquet table from `folder`, selecting `columns` or all columns if none are given."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet").select(*columns or "*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds` deterministic folds. False for null IDs."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def document_shards(
    spark: SparkSession, sf_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all documents to shards and return each one's location, plus its shard if one more shard were added."""
    docs_df = read_table(spark, sf_dir, "documents")
    sharded_df = sharding.write_shards(
        docs_df, f"{resolve_output_folder(spark, keep_in, 'shards')}/documents", SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (F.octet_length(as_text("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(as_text("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def language_model_scores(
    spark: SparkSession, sf_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on the corpus with a 10% holdout."""
    docs_df = _read_texts(spark, sf_dir)
    is_holdout = in_fold(10, 0)
    model = ngram_model.train(
        docs_df.filter(~is_holdout),
        f"{resolve_output_folder(spark, keep_in, 'model')}/ngrams",
    )
    if keep_in:
        model.save(spark)
    return ngram_model.score(docs_df, model, Scratch(spark, "scores")).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on `labels.toxic`, using a 25% holdout."""
    is_holdout = in_fold(4, 2)
    model = toxicity.train(
        *(
            read_table(spark, sf_dir, name).filter(~is_holdout)
            for name in ("documents", "labels")
        )
    )
    scored_df = toxicity.score(_read_texts(spark, sf_dir), model)
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end spans, with counts and a digest of the base rule matches.

    Formats are learned from base rule matches across the whole corpus. Spans matched only by a learned format have
    their kind prefixed with `like_`.
    """
    formats = secret_scan.learn_formats(
        secret_scan.labelled_tokens(_read_texts(spark, sf_dir))
    )
    base_spans = F.filter("secrets", lambda span: ~span.inferred)

    def format_spans(spans: Column | str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(
                ":",
                F.concat_ws("_", F.when(span.inferred, "like"), span.kind),
                span.start,
                span.end,
            )

        return F.array_join(F.transform(spans, format_span), ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_secrets(_read_texts(spark, sf_dir), formats).select(
        "doc_id",
        *map(count_base_spans, secret_scan.BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document when source weights cycle through 5, 2, 1 in name order."""
    scratch = Scratch(spark, "mix")
    docs_df = mixing.with_word_counts(
        read_table(spark, sf_dir, "documents", "doc_id", "text", "source")
    )
    keyed_df = docs_df.withColumns(
        {
            "identity": F.xxhash64("doc_id", "text"),
            "row": F.monotonically_increasing_id(),
        }
    )
    sizes_df = scratch.stage(keyed_df.drop("text"))
    plan_df, sources_df = mixing.plan(
        sizes_df, mixing.MixConfig(SOURCE_WEIGHTS), scratch
    )
    counts_df = sizes_df.join(
        plan_df.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left"
    ).fillna(0, "taken")
    return skew_safe_join(counts_df, sources_df, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is a multiple of 20."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    index = neighbours.build_index(
        embeddings_df, f"{resolve_output_folder(spark, keep_in, 'index')}/segments"
    )
    return neighbours.search(
        index, embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    tokenizer = bpe.Tokenizer()
    encoded_df = bpe.encode(_read_texts(spark, sf_dir), tokenizer, packed=True).drop(
        "text"
    )
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, returning each document's cluster ID (minimum `doc_id`) and cluster size."""
    return near_duplicates.find_duplicate_clusters(
        _read_texts(spark, sf_dir), Scratch(spark, "near-duplicates")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and filter result from the base rules and trees fitted to `labels.quality`."""
    forest = quality.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.score_quality(_read_texts(spark, sf_dir), forest).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    is_holdout = in_fold(3, 1)
    automata = language.train(
        read_table(spark, sf_dir, "documents").filter(~is_holdout)
    )
    predictions_df = language.identify_language(_read_texts(spark, sf_dir), automata)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
