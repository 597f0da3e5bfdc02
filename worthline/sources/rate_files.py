"""Ingestion of euro reference rates into the `fx_rates` table.

Files use the European Central Bank's rate history format: CSV with a `Date` column, one column per currency,
and N/A for missing rates. Files downloaded at different times overlap and may contain conflicting values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.text import to_number
from worthline.operators.fx import BASE_CURRENCY
from worthline.operators.merge import INSERTED, KEPT, UPDATED
from worthline.operators.relational import repartition_if_small
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import TABLE_SCHEMAS
from worthline.sources.scratch import Scratch, resolve_output_folder
from worthline.sources.table import Table, empty_frame

_RATE_KEY = ["currency", "rate_date"]


def read_rate_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with its `text`, its path as `file_id` and its modification time as `fetched_at`."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr(
        "_metadata.file_path file_id",
        "_metadata.file_modification_time fetched_at",
        "value text",
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line, with `header`, `cells`, `rate_date` and a rejection `reason` if invalid.

    A file without a header yields a single rejected row. `raw` holds the original text of the file or line.
    """
    lines = F.array_remove(
        F.split(F.regexp_replace("text", "\\A\ufeff", ""), "\r?\n"), ""
    )
    with_header = files.withColumn("lines", lines).withColumn(
        "header", _split_cells(F.get("lines", 0))
    )
    has_header = F.get("header", 0).eqNullSafe("Date")
    data_lines = F.when(has_header, F.slice("lines", 2, F.size("lines"))).otherwise(
        F.array("text")
    )
    rows = with_header.select(
        "file_id", "fetched_at", "header", F.posexplode(data_lines).alias("line", "raw")
    )
    date_cell = F.col("cells")[0]
    rate_date = F.when(
        date_cell.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_cell.try_cast("date"),
    )
    reason = (
        F.when(~has_header, "no_header")
        .when(F.size("cells") != F.size("header"), "number_of_cells")
        .when(rate_date.isNull(), "bad_date")
    )
    return rows.withColumn("cells", _split_cells(F.col("raw"))).withColumns(
        {"rate_date": rate_date, "reason": reason}
    )


def deduplicate_readings(lines: DataFrame) -> DataFrame:
    """Deduplicate positive rates by currency and date.

    `offered` is the last rate in the most recent file, and `readings` is the count before deduplication.
    """
    cells = lines.filter("reason IS NULL").selectExpr(
        "rate_date",
        "fetched_at",
        "file_id",
        "line",
        "posexplode(arrays_zip(header, cells)) AS (place, cell)",
    )
    return (
        cells.withColumns(
            {
                "currency": F.col("cell.header"),
                "offered": to_number(F.col("cell.cells")),
            }
        )
        .filter(
            f"place > 0 AND offered > 0 AND currency NOT IN ('', '{BASE_CURRENCY}')"
        )
        .groupBy(*_RATE_KEY)
        .agg(
            F.expr("max(struct(fetched_at, file_id, line, place, offered)) AS last"),
            F.count("*").alias("readings"),
        )
        .select(*_RATE_KEY, "last.offered", "last.file_id", "readings")
    )


def import_rates(
    files: DataFrame, base: Inputs, target: Inputs, scratch: Scratch
) -> DataFrame:
    """Upsert the files' rates into those from `base`, publish to `target`, and return each rate with its `action`.

    No rates are deleted. Rejected files and lines go to `quarantine/rate_files` in the target, without duplicates.
    """
    spark = target.spark
    lines = split_lines(repartition_if_small(files))
    existing = (
        base.read("fx_rates")
        if base.has("fx_rates")
        else empty_frame(spark, TABLE_SCHEMAS["fx_rates"])
    )
    merged = (
        existing.withColumn("stored", F.lit(True))
        .join(deduplicate_readings(lines), _RATE_KEY, "full")
        .selectExpr(
            *_RATE_KEY,
            "coalesce(offered, rate) AS rate",
            f"""CASE WHEN stored IS NULL THEN '{INSERTED}' WHEN coalesce(offered, rate) <=> rate THEN '{KEPT}'
            ELSE '{UPDATED}' END AS action""",
            "file_id",
            "coalesce(readings, 0) AS readings",
        )
    )

    def quarantine_rejected_lines() -> None:
        rejected = lines.filter("reason IS NOT NULL").selectExpr(
            "string(file_id) AS file", "line", "raw", "reason"
        )
        quarantine = Table(
            spark,
            f"{target.folder}/quarantine/rate_files",
            dict(rejected.dtypes),
            date_column=None,
        )
        quarantine.append(rejected.subtract(quarantine.read()))

    merged, _ = run_concurrently(
        spark, [lambda: scratch.stage(merged), quarantine_rejected_lines]
    )
    if (
        not target.has("fx_rates")
        or not merged.filter(F.col("action") != KEPT).isEmpty()
    ):
        target.revise(
            "fx_rates",
            merged.select(*TABLE_SCHEMAS["fx_rates"]),
            merged.select(*_RATE_KEY),
        )
    return merged


def rate_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all downloaded rate histories from the `rate_files` table into a copy of `fx_rates`."""
    inputs = Inputs(spark, data_dir)
    target = Inputs(spark, resolve_output_folder(spark, output_dir, "rates"))
    base = target if target.has("fx_rates") else inputs
    return import_rates(
        inputs.read("rate_files"), base, target, Scratch(spark, "merged-rates")
    )


def _split_cells(line: Column) -> Column:
    return F.split(F.trim(line), " *+, *+")
