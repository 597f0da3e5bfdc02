"""Expose the warehouse in the Spark SQL catalog as a database with three tables and the `total` view."""

import re
from itertools import chain, groupby

from pyspark.sql import SparkSession

from worthline.functions.money import scaled_sum_sql
from worthline.operators.owners import category_label_sql
from worthline.sources.files import Folder, literal_path
from worthline.sources.schemas import CATEGORIES, SNAPSHOT_SCHEMAS, VALUE_COLUMN, to_ddl
from worthline.sources.table import Table, Version

TOTAL_VIEW = "total"

_LABELS_PATH = "worthline.labels"


class Database:
    """A database in the session's catalog whose tables point at the warehouse's published folders."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a valid database name")
        self.spark = spark
        self.name = name

    def create(self, location: str) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_literal(self._absolute(location))}"
        )

    def exists(self) -> bool:
        """Return whether the database exists in this session's catalog."""
        return self.spark.catalog.databaseExists(self.name)

    def show(self, category: str, table: Table) -> None:
        """Register the category's table if needed, and atomically point it at the current version.

        The location is a glob over the version's folders. Catalog partitions could only be updated one at a time,
        and would make `date` the last column. The catalog cannot apply patches, so they are compacted first.
        """
        name = f"{self.name}.{category}"
        registered_version = None
        # Recheck the version, since concurrent writers may update the catalog out of order.
        while registered_version != table.current().number:
            table.fold_patches()
            version = table.current()
            location = _quote_literal(self._pattern(table, version))
            if not self.spark.catalog.tableExists(name):
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(SNAPSHOT_SCHEMAS[category])}) USING parquet"
                    f" OPTIONS (recursiveFileLookup true) LOCATION {location}"
                )
            else:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            registered_version = version.number

    def create_total_view(self, configs_path: str) -> None:
        """Create the daily totals view if it is missing, or replace it if the config path for its labels changed.

        The view is not materialized, so it always reflects the current tables.
        """
        name = f"{self.name}.{TOTAL_VIEW}"
        configs_path = self._absolute(configs_path)
        if (
            self.spark.catalog.tableExists(name)
            and self._property(name, _LABELS_PATH) == configs_path
        ):
            return
        holdings_sql = " UNION ALL ".join(
            f"SELECT owner_id, date, '{category}' AS category, {VALUE_COLUMN[category]} AS value"
            f" FROM {self.name}.{category}"
            for category in CATEGORIES
        )
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_LABELS_PATH}' = {_quote_literal(configs_path)}) AS
            SELECT owner_id, date, total_balance, {category_label_sql()} AS source, category
            FROM (
                SELECT owner_id, date, category, {scaled_sum_sql("value", 2)} / 100 AS total_balance
                FROM ({holdings_sql})
                GROUP BY owner_id, date, category
            )
            LEFT JOIN parquet.`{configs_path.replace("`", "``")}` USING (owner_id)
            """)

    def _pattern(self, table: Table, version: Version) -> str:
        """Build a glob matching only the version's folders, using a write's root if all its subfolders are current."""
        if not version.folders:
            empty_dir = Folder(self.spark, f"{table.path}/empty")
            empty_dir.create()
            return literal_path(empty_dir.absolute_path())
        data_dir = Folder(self.spark, table.data_path)
        paths = []
        for write_dir, folders in groupby(
            sorted(chain(*version.folders.values())),
            lambda path: path.partition("/")[0],
        ):
            folders = list(folders)
            paths += (
                [write_dir]
                if 1 < len(folders) == len(data_dir.names(write_dir))
                else folders
            )
        return f"{literal_path(data_dir.absolute_path())}/{{{','.join(paths)}}}"

    def _absolute(self, path: str) -> str:
        """Make the path absolute, since the catalog resolves relative paths against Spark's own warehouse directory."""
        return Folder(self.spark, path).absolute_path()

    def _property(self, name: str, key: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {name} ('{key}')").first()["value"]


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
