"""Net worth over time.

Holdings are first aggregated to one row per owner and day, so downstream window partitions contain at most
one row per calendar day, regardless of how many accounts an owner has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.money import change_pct, from_cents, sum_cents, sum_money
from worthline.operators.holdings import SERIES_KEY
from worthline.operators.owners import with_owner_currency
from worthline.operators.relational import filter_latest_date
from worthline.operators.timeline import date_window, previous_day_value
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES

FORWARD_FILL_DAYS = 7
MEAN_WINDOWS_DAYS = (7, 30)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 10_000


def daily_net_worth(holdings: DataFrame) -> DataFrame:
    """Compute each owner's net worth in `cents` for every date with holdings."""
    return holdings.groupBy("owner_id", "date").agg(sum_cents("value").alias("cents"))


def compute_net_worth_history(holdings: DataFrame) -> DataFrame:
    """Compute net worth per owner and date, with category totals and the day-over-day change."""
    category_totals = holdings.groupBy("owner_id", "date").agg(
        *[
            sum_cents(f"if(category = '{category}', value, NULL)").alias(category)
            for category in CATEGORIES
        ]
    )
    daily_totals = category_totals.withColumn(
        "cents", F.expr(" + ".join(CATEGORIES))
    ).withColumn(
        "before",
        F.coalesce(previous_day_value("cents", date_window("owner_id")), F.lit(0.0)),
    )
    change = from_cents(F.col("cents") - F.col("before"))
    return daily_totals.select(
        "owner_id",
        "date",
        *[from_cents(category).alias(f"{category}_total") for category in CATEGORIES],
        from_cents("cents").alias("net_worth"),
        change.alias("change"),
        change_pct(change, from_cents("before")).alias("change_pct"),
        F.expr("if(cents > 0, (stock + crypto) / cents, NULL)").alias("invested_share"),
    )


def forward_fill_net_worth(
    holdings: DataFrame, max_fill_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Compute net worth per calendar day, forward-filling each source's last total for up to `max_fill_days` days."""
    source_totals = (
        holdings.filter("source IS NOT NULL")
        .groupBy(*SERIES_KEY, "date")
        .agg(F.sum("value").alias("total"))
        .withColumn("next_report", F.lead("date").over(date_window(*SERIES_KEY)))
    )
    ages_sql = f"sequence(0, least({max_fill_days}, datediff(next_report, date) - 1))"
    covered_days = (
        source_totals.selectExpr(
            "owner_id", "date", "total", f"explode({ages_sql}) AS age"
        )
        .groupBy("owner_id", F.date_add("date", "age").alias("date"))
        .agg(
            sum_money("total").alias("net_worth"),
            F.count_if(F.col("age") == 0).alias("fresh_sources"),
            F.count_if(F.col("age") > 0).alias("carried_sources"),
        )
    )
    last_report = F.max(F.when(F.col("fresh_sources") > 0, F.col("date"))).over(
        Window.partitionBy("owner_id")
    )
    days_in_range = (
        covered_days.withColumn("last_report", last_report)
        .filter("date <= last_report")
        .withColumn("next_covered", F.lead("date").over(date_window("owner_id")))
    )
    # Zero-fill any remaining gap after each covered day.
    offsets = F.expr(
        "explode(sequence(0, coalesce(datediff(next_covered, date) - 1, 0)))"
    )
    return days_in_range.withColumn("offset", offsets).selectExpr(
        "owner_id",
        "date_add(date, offset) AS date",
        *[
            f"if(offset = 0, {name}, 0) AS {name}"
            for name in ("net_worth", "fresh_sources", "carried_sources")
        ],
    )


def compute_trend(holdings: DataFrame) -> DataFrame:
    """Compute the calendar-day moving averages, running peak and drawdown of each owner's net worth."""
    window = Window.partitionBy("owner_id").orderBy("day")
    # Break ties in net worth by taking the earliest day.
    peak = F.max(F.expr("struct(cents, -day AS earliness, date)")).over(window)
    means = {
        f"mean_{days}d": F.avg("cents").over(window.rangeBetween(1 - days, 0))
        for days in MEAN_WINDOWS_DAYS
    }
    trend = (
        daily_net_worth(holdings)
        .withColumn("day", F.unix_date("date"))
        .withColumns({**means, "top": peak})
    )
    return trend.select(
        "owner_id",
        "date",
        from_cents("cents").alias("net_worth"),
        *[from_cents(name).alias(name) for name in means],
        from_cents("top.cents").alias("peak"),
        F.col("top.date").alias("peak_date"),
        F.expr("if(top.cents > 0, (top.cents - cents) / top.cents * 100, NULL)").alias(
            "drawdown_pct"
        ),
    )


def compute_month_end_values(holdings: DataFrame) -> DataFrame:
    """Roll up closing values by source, category and owner, using each owner's latest date in each month."""
    month_key = ["owner_id", "month_start"]
    closing_holdings = filter_latest_date(
        holdings.withColumn("month_start", F.trunc("date", "month")), month_key
    )
    source_totals = (
        closing_holdings.fillna({"source": "Unknown"})
        .groupBy(*month_key, "date", "category", "source")
        .agg(F.sum("value").alias("value"))
    )
    group_cols = [*month_key, "date", "category", "source"]
    level = F.get(F.lit(["source", "category", "owner"]), F.bit_count(F.grouping_id()))
    rollup = (
        source_totals.groupingSets(
            [group_cols, group_cols[:-1], group_cols[:-2]], *group_cols
        )
        .agg(level.alias("level"), sum_cents("value").alias("cents"))
        .fillna({"category": "*", "source": "*"})
    )
    window = Window.partitionBy("owner_id", "level", "category", "source").orderBy(
        "month_start"
    )
    has_previous_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return rollup.select(
        *month_key,
        "level",
        "category",
        "source",
        F.col("date").alias("closing_date"),
        from_cents("cents").alias("closing_value"),
        F.when(
            has_previous_month, from_cents(F.col("cents") - F.lag("cents").over(window))
        ).alias("change"),
    )


def compute_percentiles(holdings: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute approximate net worth percentiles per date and owner currency, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    group_stats = (
        with_owner_currency(daily_net_worth(holdings), configs)
        .groupBy("date", F.col("owner_currency").alias("currency"))
        .agg(
            F.count("*").alias("owners"),
            F.percentile_approx("cents", fractions, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_cols = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "found")
    ).alias("percentile", "cents")
    return group_stats.select("*", percentile_cols).select(
        "date",
        "currency",
        "percentile",
        "owners",
        from_cents("cents").alias("net_worth"),
    )


def net_worth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's net worth, category totals and daily change for every snapshot date."""
    return compute_net_worth_history(Inputs(spark, data_dir).holdings())


def net_worth_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily net worth, forward-filled to avoid false dips when data collection fails."""
    return forward_fill_net_worth(Inputs(spark, data_dir).holdings())


def net_worth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the moving averages, peak and drawdown of each owner's net worth."""
    return compute_trend(Inputs(spark, data_dir).holdings())


def month_end_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly closing values per owner, with subtotals by category and source."""
    return compute_month_end_values(Inputs(spark, data_dir).holdings())


def net_worth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily net worth percentiles among owners with the same currency."""
    inputs = Inputs(spark, data_dir)
    return compute_percentiles(inputs.holdings(), inputs.read("owner_configs"))
