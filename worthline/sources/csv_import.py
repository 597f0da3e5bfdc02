"""Load CSV files into a typed table, matching columns by name."""

import csv
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from worthline.functions.text import to_number
from worthline.sources.files import literal_path
from worthline.sources.schemas import Schema
from worthline.sources.scratch import Scratch
from worthline.sources.table import Table

# RFC 4180 with a header. An unquoted empty cell is null and a quoted one is an empty string; whitespace is preserved.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD_COLUMN = "_malformed_record"

# Progress key recording which version of the imported-files manifest a table's rows reflect.
_IMPORTED = "imported_files"


def read_cells(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files as string columns named by the header. Mismatched headers across files are an error.

    Cells may contain line breaks, so files are not splittable. Deliver a large import as many files.
    """
    # Spark's default `nullValue` is the empty string, which would turn quoted empty cells into nulls as well.
    reader = spark.read.options(**CSV_FORMAT, nullValue=uuid.uuid4().hex)
    header = next(
        csv.reader(spark.read.text(paths).filter("value != ''").first() or [""])
    )
    read_schema = StructType(
        [StructField(name, StringType()) for name in [*header, _CORRUPT_RECORD_COLUMN]]
    )
    return reader.csv(
        paths,
        read_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )


def cast_cells(
    raw_df: DataFrame, schema: Schema, required: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the schema by name, filling missing columns with null.

    `faults` lists the columns that failed to cast or are required but empty. Rows with faults also keep their
    original content in `raw`.
    """
    source_columns = [name for name in raw_df.columns if name != _CORRUPT_RECORD_COLUMN]
    text = {
        name: raw_df[name] if name in source_columns else F.lit(None).cast("string")
        for name in schema
    }
    typed = {name: _cast(text[name], data_type) for name, data_type in schema.items()}
    column_errors = [
        F.when(
            typed[name].isNull() & (text[name].isNotNull() | F.lit(name in required)),
            name,
        )
        for name in schema
    ]
    errors = F.array_compact(
        F.array(
            F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "number of cells"),
            *column_errors,
        )
    )
    raw_record = F.coalesce(_CORRUPT_RECORD_COLUMN, F.to_json(F.struct("*")))
    return raw_df.select(
        *[value.alias(name) for name, value in typed.items()],
        errors.alias("faults"),
        F.when(F.size(errors) > 0, raw_record).alias("raw"),
    )


def import_csv(folder: str, table: Table, quarantine_path: str) -> Table:
    """Append valid rows to the table and invalid rows to a quarantine table, and return the quarantine table.

    Duplicate rows are allowed, so imports are tracked per file, by path, size and modification time. Only new or
    changed files are read.
    """
    spark = table.spark
    schema = {**table.schema, "faults": "array<string>", "raw": "string"}
    quarantine = Table(spark, quarantine_path, schema, date_column=None)
    source_files = spark.read.load(folder, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    with Scratch(spark, "csv-import") as scratch:

        @cache
        def load_files(paths: tuple[str, ...]) -> DataFrame:
            raw_df = read_cells(spark, list(map(literal_path, paths)))
            return scratch.stage(
                cast_cells(raw_df, table.schema, required=[table.date_column])
            )

        # Each table has its own manifest, so a failure between the two writes neither loses nor duplicates rows.
        for target, row_filter in (
            (quarantine, "raw IS NOT NULL"),
            (table, "raw IS NULL"),
        ):
            manifest = Table(
                spark,
                f"{target.path}/{_IMPORTED}",
                dict(source_files.dtypes),
                date_column=None,
            )
            imported_files = manifest.read(
                version=manifest.version(target.current().progress.get(_IMPORTED, 0))
            )
            if paths := tuple(
                sorted(
                    file.path
                    for file in source_files.subtract(imported_files).collect()
                )
            ):
                manifest_version = manifest.replace(
                    imported_files.union(source_files).distinct()
                )
                target.append(
                    load_files(paths).filter(row_filter),
                    {_IMPORTED: manifest_version.number},
                )
    return quarantine


def _cast(text: Column, data_type: str) -> Column:
    return to_number(text) if data_type == "double" else text.try_cast(data_type)
