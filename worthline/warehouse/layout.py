"""Warehouse directory layout and setup."""

import hashlib
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from worthline.operators.holdings import union_holdings
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES, PROVENANCE_SCHEMA, SNAPSHOT_SCHEMAS
from worthline.sources.table import Table
from worthline.warehouse.catalog import Database

FAILED_FETCH_SCHEMA = {
    "job": "string",
    "fetch_id": "bigint",
    "owner_id": "bigint",
    "date": "date",
    "source": "string",
    "reason": "string",
}

# Progress metadata key for the catalog database in which a table is registered.
_CATALOG_DATABASE_KEY = "database"


@dataclass(frozen=True)
class Warehouse:
    """The snapshot tables, quarantine tables and reports under one root directory.

    If `database` is set, the tables are also registered in that catalog database. If `tracked` is set, rows
    carry fetch provenance, so fetches can be merged in any order. Both settings are persisted with each table, so
    later writers do not need to pass them.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    tracked: bool = False

    @classmethod
    def with_own_database(cls, spark: SparkSession, root: str) -> Self:
        """Return the warehouse under `root`, with a catalog database name derived from that path."""
        return cls(
            spark, root, f"worthline_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )

    def table(self, category: str) -> Table:
        """Return the `bank`, `stock` or `crypto` snapshot table, partitioned by date and sorted by source."""
        _validate_category(category)
        path = f"{self.root}/{category}"
        has_provenance = (
            self.tracked
            or PROVENANCE_SCHEMA.keys()
            <= Table(self.spark, path, {}).current().schema.keys()
        )
        schema = {
            **SNAPSHOT_SCHEMAS[category],
            **(PROVENANCE_SCHEMA if has_provenance else {}),
        }
        sync_catalog = partial(self._show, category)
        return Table(
            self.spark,
            path,
            schema,
            sort_by=["source"],
            on_publish=sync_catalog,
            compression="zstd",
        )

    def quarantine(self, category: str) -> Table:
        """Return the category's quarantine table of failed fetches and their failure reasons."""
        _validate_category(category)
        return Table(
            self.spark, f"{self.root}/quarantine/{category}", FAILED_FETCH_SCHEMA
        )

    def holdings(self) -> DataFrame:
        """Union the current rows of all three snapshot tables into a common schema."""
        snapshots = run_concurrently(
            self.spark, [self.table(category).read for category in CATEGORIES]
        )
        return union_holdings(dict(zip(CATEGORIES, snapshots, strict=True)))

    def publish_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named report with `rows` and return the written data."""
        report = Table(
            self.spark,
            f"{self.root}/reports/{name}",
            dict(rows.dtypes),
            date_column=None,
        )
        return report.read(version=report.replace(rows))

    def set_up(self, inputs: Inputs) -> None:
        """Create the database, tables and view, in that order, skipping any that already exist."""
        database = Database(self.spark, self.database) if self.database else None
        if database:
            database.create(self.root)

        def set_up_category(category: str) -> None:
            table = self.set_up_table(category, inputs)
            if (
                database
                and table.current().progress.get(_CATALOG_DATABASE_KEY) != database.name
            ):
                table.publish(
                    table.current(), {}, {_CATALOG_DATABASE_KEY: database.name}
                )
            elif database:
                database.show(category, table)

        run_concurrently(
            self.spark, [partial(set_up_category, category) for category in CATEGORIES]
        )
        if database:
            database.create_total_view(inputs.current_path("owner_configs"))

    def set_up_table(self, category: str, inputs: Inputs) -> Table:
        """Create a snapshot table if it does not exist, seeding it with any historical snapshots in `inputs`."""
        table = self.table(category)
        if table.current().number == 0:
            table.create(
                inputs.snapshots(category)
                if inputs.has(f"{category}_snapshots")
                else None
            )
        return table

    def _show(self, category: str, table: Table) -> None:
        database_name = table.current().progress.get(_CATALOG_DATABASE_KEY)
        if database_name and (database := Database(self.spark, database_name)).exists():
            database.show(category, table)


def _validate_category(category: str) -> None:
    if category not in CATEGORIES:
        raise ValueError(
            f"There is no table {category!r}; the tables are {', '.join(CATEGORIES)}"
        )
