"""Publish each owner's history by dataset, so that one household can be read without a full table scan.

Partitioning by dataset would create millions of small files. Instead, datasets are hashed into buckets and sorted
within them, so a read scans one bucket and skips unrelated row groups.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.date_range import ALL_DATES, DateRange
from worthline.operators.holdings import union_holdings
from worthline.operators.relational import skew_safe_join
from worthline.plans.validation import config_faults
from worthline.reports.summary import filter_last_two_days, nest_summary, summarise
from worthline.reports.totals import sum_category_cents, compute_totals_in_ranges
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES
from worthline.sources.scratch import resolve_output_folder
from worthline.sources.table import Table

NUM_BUCKETS = 32
NO_CONFIGURATION = "no_configuration"

_DATASET_KEY = ("project_id", "schema_id")


@dataclass(frozen=True)
class Household:
    """The published holdings and configuration of one owner, or of all owners sharing a dataset."""

    holdings: DataFrame
    configs: DataFrame

    def totals(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Return the daily totals in a date range, numbered newest first."""
        return compute_totals_in_ranges(
            self.holdings, self.configs, {"range": dates}
        ).drop("request")

    def summary(self) -> DataFrame:
        """Return the latest day-over-day summary per label."""
        return summarise(
            filter_last_two_days(sum_category_cents(self.holdings)), self.configs
        )


@dataclass(frozen=True)
class Datasets:
    """The published `bank`, `stock` and `crypto` tables, plus `directory` (valid owners) and `withheld` (excluded)."""

    spark: SparkSession
    root: str

    def publish(self, inputs: Inputs, num_buckets: int = NUM_BUCKETS) -> None:
        """Publish all holdings of owners with a valid configuration. Unchanged tables are not rewritten."""
        configs = inputs.read("owner_configs")
        violations = config_faults(configs, inputs.read("account_registry"))
        bucket = F.pmod(F.hash(*_DATASET_KEY), F.lit(num_buckets))
        self._publish(
            "directory",
            configs.join(violations, "owner_id", "left_anti").withColumn(
                "bucket", bucket
            ),
            None,
        )
        owner_buckets = self.read("directory").select(
            "owner_id", "bucket", *_DATASET_KEY
        )

        def publish_holdings(category: str) -> None:
            bucketed_df = skew_safe_join(
                inputs.snapshots(category), owner_buckets, ["owner_id"], "inner"
            )
            self._publish(category, bucketed_df, "bucket")

        unconfigured_owners = (
            inputs.holdings()
            .select("owner_id")
            .distinct()
            .join(configs, "owner_id", "left_anti")
        )
        invalid_owners = violations.selectExpr("owner_id", "rule AS reason")
        exclusions = invalid_owners.union(
            unconfigured_owners.select("owner_id", F.lit(NO_CONFIGURATION))
        )
        publish_exclusions = partial(self._publish, "withheld", exclusions, None)
        run_concurrently(
            self.spark,
            [
                publish_exclusions,
                *[partial(publish_holdings, category) for category in CATEGORIES],
            ],
        )

    def read(self, table_name: str, buckets: list[str] | None = None) -> DataFrame:
        """Read the given buckets of a published table (all by default)."""
        return Table.open(self.spark, f"{self.root}/{table_name}").read(buckets)

    def of_owner(self, owner_id: int) -> Household:
        """Return one owner's data, excluding other owners in the same dataset."""
        return self._household(F.col("owner_id") == owner_id)

    def of_dataset(self, project_id: str, schema_id: str) -> Household:
        """Return the data of all owners configured with this dataset."""
        return self._household(_in_dataset(project_id, schema_id))

    def _household(self, owner_filter: Column) -> Household:
        owners = self.read("directory").filter(owner_filter)
        if not (first_owner := owners.first()):
            raise LookupError(f"Nothing is published in {self.root} for {owner_filter}")
        row_filter = owner_filter & _in_dataset(
            first_owner.project_id, first_owner.schema_id
        )
        tables = {
            category: self.read(category, [str(first_owner.bucket)]).filter(row_filter)
            for category in CATEGORIES
        }
        return Household(union_holdings(tables), owners)

    def _publish(
        self, table_name: str, df: DataFrame, partition_column: str | None
    ) -> None:
        sort_columns = (
            [*_DATASET_KEY, "owner_id", "date"] if partition_column else ["owner_id"]
        )
        table = Table(
            self.spark,
            f"{self.root}/{table_name}",
            dict(df.dtypes),
            partition_column,
            sort_columns,
        )
        if not table.current().number or _compute_checksum(
            table.read()
        ) != _compute_checksum(df):
            table.replace(df)


def household_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the datasets, and read back each valid owner's row counts, date range and latest total."""
    datasets = Datasets(spark, resolve_output_folder(spark, output_dir, "datasets"))
    datasets.publish(Inputs(spark, data_dir))
    owners = datasets.read("directory")
    all_households = Household(
        union_holdings({category: datasets.read(category) for category in CATEGORIES}),
        owners,
    )
    count_exprs = {
        f"{category}_rows": F.expr(f"sum(if(category = '{category}', count, 0))")
        for category in CATEGORIES
    }
    agg_exprs = count_exprs | {
        "view_rows": F.count("*"),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
    }
    daily_counts = all_households.holdings.groupBy(
        "owner_id", "date", "category"
    ).count()
    owner_stats = daily_counts.groupBy("owner_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return (
        owners.join(owner_stats, "owner_id", "left")
        .join(nest_summary(all_households.summary()), "owner_id", "left")
        .select("owner_id", *_DATASET_KEY, *agg_exprs, "total_today", "total_change")
        .fillna(0, [*count_exprs, "view_rows"])
    )


def _in_dataset(project_id: str, schema_id: str) -> Column:
    return (F.col("project_id") == project_id) & (F.col("schema_id") == schema_id)


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")),
        ).first()
    )
