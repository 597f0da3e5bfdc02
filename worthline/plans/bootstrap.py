"""Initialize a new warehouse and describe the objects in its database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.relational import union_all
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES
from worthline.sources.scratch import resolve_output_folder
from worthline.warehouse.catalog import TOTAL_VIEW
from worthline.warehouse.layout import Warehouse


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return the catalog schemas and row counts of the three tables and the view, with one row per column."""

    def describe_object(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        kind = (
            "view"
            if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
            else "table"
        )
        column_types = F.create_map(
            *[F.lit(part) for column in df.dtypes for part in column]
        )
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("object_kind"),
            F.explode(column_types).alias("column_name", "data_type"),
            "row_count",
        )

    metadata = union_all(describe_object(name) for name in (*CATEGORIES, TOTAL_VIEW))
    return metadata.select(
        "object_name", "column_name", "object_kind", "data_type", "row_count"
    )


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set up a new warehouse and describe it. Setup runs twice; it is idempotent, so the second run is a no-op."""
    warehouse = Warehouse.with_own_database(
        spark, resolve_output_folder(spark, output_dir, "warehouse")
    )
    warehouse.set_up(Inputs(spark, data_dir))
    warehouse.set_up(Inputs(spark, data_dir))
    return describe_database(spark, warehouse.database)
