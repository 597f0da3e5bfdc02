"""Segment owners by asset allocation (cash, stocks and crypto) and total wealth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import sum_cents
from worthline.operators.kmeans import fit_kmeans
from worthline.operators.relational import filter_latest_date
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES
from worthline.sources.scratch import Scratch, resolve_output_folder

FEATURES = ("bank_share", "stock_share", "crypto_share", "wealth")

# Heuristic rules that initialise the clusters: savers, mostly cash, stock investors, crypto investors, mixed.
INITIAL_SEGMENT_RULES = (
    "bank_share >= 0.9",
    "bank_share >= 0.6",
    "stock_share >= 0.6",
    "crypto_share >= 0.6",
    "true",
)


def owner_features(holdings: DataFrame) -> DataFrame:
    """Compute features for each owner with a positive total on their latest date.

    Negative category totals are clipped to zero first.
    """
    category_totals = [
        F.greatest(
            sum_cents(f"if(category = '{category}', value, NULL)"), F.lit(0.0)
        ).alias(category)
        for category in CATEGORIES
    ]
    return (
        filter_latest_date(holdings, ["owner_id"])
        .groupBy("owner_id")
        .agg(*category_totals)
        .withColumn("cents", F.expr(" + ".join(CATEGORIES)))
        .filter("cents > 0")
        .selectExpr(
            "owner_id",
            *[f"{category} / cents AS {category}_share" for category in CATEGORIES],
            "log10(1 + cents / 100) / 5 AS wealth",
        )
    )


def assign_segments(features: DataFrame) -> DataFrame:
    """Assign each owner a `segment` using k-means initialised from `INITIAL_SEGMENT_RULES`."""
    when_clauses = " ".join(
        f"WHEN {rule} THEN {segment}"
        for segment, rule in enumerate(INITIAL_SEGMENT_RULES)
    )
    segment = fit_kmeans(
        features,
        FEATURES,
        F.expr(f"CASE {when_clauses} END"),
        len(INITIAL_SEGMENT_RULES),
    )
    return features.withColumn("segment", segment)


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return the owner count and mean feature values for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("owners"), *means)


def owner_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster owners into five investor segments, and write the segment centroids and sizes."""
    scratch = Scratch(spark, "segments")
    segmented = assign_segments(
        scratch.stage(owner_features(Inputs(spark, data_dir).holdings()))
    )
    compute_segment_centroids(segmented).write.parquet(
        resolve_output_folder(spark, output_dir, "centres")
    )
    return segmented
