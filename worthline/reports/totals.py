"""Daily totals per owner and category: the base view for other reports, and date range queries over it."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.date_range import DateRange
from worthline.functions.money import from_cents, sum_cents_or_null
from worthline.operators.owners import category_label_sql
from worthline.sources.inputs import Inputs

# One request for each supported combination of date bounds.
STANDARD_REQUESTS = {
    "all": DateRange(),
    "from": DateRange(start="2025-03-15"),
    "to": DateRange(end="2025-01-20"),
    "between": DateRange("2025-02-01", "2025-02-28"),
}


def sum_category_cents(holdings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum values as `cents` per owner, date, category and any extra keys, without currency conversion."""
    return holdings.groupBy("owner_id", "date", "category", *extra_keys).agg(
        sum_cents_or_null("value").alias("cents")
    )


def with_category_label(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Add `source`, the owner's label for the row's category."""
    return df.join(configs, "owner_id", "left").selectExpr(
        *df.columns, f"{category_label_sql()} AS source"
    )


def compute_daily_totals(holdings: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute one labelled total per owner, date and category. A total is null if all its values are null."""
    labelled = with_category_label(sum_category_cents(holdings), configs)
    return labelled.select(
        "owner_id",
        "date",
        from_cents("cents").alias("total_balance"),
        "source",
        "category",
    )


def compute_totals_in_ranges(
    holdings: DataFrame, configs: DataFrame, requests: Mapping[str, DateRange]
) -> DataFrame:
    """Compute daily totals for each named date range, numbered newest first per request and owner.

    All requests share one scan, which skips dates outside the requested ranges.
    """
    predicates = {
        name: date_range.holds_date() for name, date_range in requests.items()
    }
    totals = compute_daily_totals(
        holdings.filter(reduce(or_, predicates.values())), configs
    )
    matching_requests = F.array_compact(
        F.array(*[F.when(in_range, name) for name, in_range in predicates.items()])
    )
    newest_first = Window.partitionBy("request", "owner_id").orderBy(
        F.desc("date"), "source", "category"
    )
    return totals.select(
        F.explode(matching_requests).alias("request"),
        "owner_id",
        "date",
        "category",
        "source",
        "total_balance",
    ).withColumn("position", F.row_number().over(newest_first))


def total_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's daily total per category, using the owner's labels."""
    inputs = Inputs(spark, data_dir)
    return compute_daily_totals(inputs.holdings(), inputs.read("owner_configs"))


def totals_range(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, DateRange] = STANDARD_REQUESTS,
) -> DataFrame:
    """Return daily totals for each requested date range, numbered newest first."""
    inputs = Inputs(spark, data_dir)
    return compute_totals_in_ranges(
        inputs.holdings(), inputs.read("owner_configs"), requests
    )
