"""Access to the input tables that every job reads from."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.holdings import union_holdings
from worthline.sources.files import Folder
from worthline.sources.schemas import RESPONSE_KEYS, CATEGORIES, TABLE_SCHEMAS, to_ddl
from worthline.sources.table import Table, empty_frame

log = logging.getLogger(__name__)

# Lookup tables used by a single feed, mapped to that feed's payload table.
_PAYLOAD_TABLE_BY_LOOKUP = {
    "broker_products": "broker_payloads",
    "coin_quotes": "crypto_payloads",
    "chain_lookups": "crypto_payloads",
}


@dataclass(frozen=True)
class Inputs:
    """Reads `<folder>/<table>.parquet` (a file or a folder of files) using the table's declared schema.

    A versioned `Table` in the same folder takes precedence. When the input folder is also the warehouse,
    reports therefore include data collected since the initial history load.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the table's source files."""
        return f"{self.folder}/{table_name}.parquet"

    def current_path(self, table_name: str) -> str:
        """Return the current data path of a config or lookup table. The path changes with every revision."""
        table = self._kept(table_name)
        return next(iter(table.paths(table.current().folders)), self.path(table_name))

    def has(self, name: str) -> bool:
        """Return whether the table exists, either as source files or as a versioned table."""
        return (
            Folder(self.spark, self.folder).has(f"{name}.parquet")
            or self._kept(name).current().number > 0
        )

    def is_delivered(self, table_name: str) -> bool:
        """Return whether the table is read from the source files at its `path`."""
        return self.has(table_name) and self._kept(table_name).current().number == 0

    def read(self, table_name: str) -> DataFrame:
        """Read the full table. Unused feeds, their lookups and snapshot history read as empty if missing."""
        table = self._kept(table_name)
        if (version := table.current()).number:
            return table.read(version=version)
        if self._goes_without(table_name):
            log.info(
                "There is no %s in %s; taking it to be empty", table_name, self.folder
            )
            return empty_frame(self.spark, table.schema)
        return (
            self.spark.read.schema(to_ddl(table.schema))
            .parquet(self.path(table_name))
            .selectExpr(*table.schema)
        )

    def revise(
        self, table_name: str, rows: DataFrame, replaced_keys: DataFrame
    ) -> None:
        """Publish a new version of a config or lookup table, deleting `replaced_keys` and inserting `rows`."""
        table = Table(
            self.spark,
            f"{self.folder}/{table_name}",
            TABLE_SCHEMAS[table_name],
            date_column=None,
        )
        base = table.current()
        if self.has(table_name):
            rows = (
                self.read(table_name)
                .join(replaced_keys, replaced_keys.columns, "left_anti")
                .unionByName(rows)
            )
        table.replace(rows, None, base)

    def payloads(self, feed: str) -> DataFrame:
        """Read a feed's raw responses, including duplicate deliveries."""
        return self.read(f"{feed}_payloads")

    def answers(self, feed: str) -> DataFrame:
        """Read a feed's responses, deduplicated by response key."""
        return self.payloads(feed).dropDuplicates(list(RESPONSE_KEYS[feed]))

    def wallet_answers(self, *kinds: str) -> DataFrame:
        """Read deduplicated crypto responses of the given kinds, filtering first to avoid shuffling other kinds."""
        filtered = self.payloads("crypto").filter(F.col("kind").isin(*kinds))
        return filtered.dropDuplicates(list(RESPONSE_KEYS["crypto"]))

    def snapshots(self, category: str) -> DataFrame:
        """Read the snapshot table for a category."""
        return self.read(f"{category}_snapshots")

    def snapshot_tables(self, *categories: str) -> dict[str, DataFrame]:
        """Return snapshot DataFrames keyed by category. Defaults to all categories."""
        return {
            category: self.snapshots(category) for category in categories or CATEGORIES
        }

    def holdings(self, *categories: str) -> DataFrame:
        """Union the snapshots of the given categories (all by default) into a common schema."""
        return union_holdings(self.snapshot_tables(*categories))

    def _goes_without(self, table_name: str) -> bool:
        parent_table = _PAYLOAD_TABLE_BY_LOOKUP.get(table_name, table_name)
        is_optional = parent_table.endswith(("_payloads", "_snapshots"))
        return (
            is_optional
            and not self.has(table_name)
            and not self.has(parent_table)
            and self.has("owner_configs")
        )

    def _kept(self, table_name: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{table_name.removesuffix('_snapshots')}",
            TABLE_SCHEMAS[table_name],
        )
