"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "embeddings": pa.schema({"vec_id": _ID, "embedding": pa.list_(pa.float32())}),
}

# Column names that collide with the operators' intermediate columns or require quoting.
CLASHING_NAMES = (
    "key",
    "label",
    "row",
    "size",
    "to",
    "count",
    "block",
    "draw",
    "document",
    "column_0",
    "a.b",
    "c`d",
)


def prose(
    seed: int, words: int, syllables: str = "ka lo mi nu pe ra si to vu wa ye zo"
) -> str:
    """Generate synthetic text with the given word count, including punctuation and line breaks."""
    rng = random.Random(seed)
    parts = syllables.split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return "".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + sep for sep in separators
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def documents(texts: list[str | None], **overrides) -> list[dict]:
    """Build rows for the documents table, with sequential IDs starting at 0."""
    fields = {"lang": "xx", "source": "web"} | overrides
    return [
        {"doc_id": i, "text": text, "n_chars": text and len(text) or 0, **fields}
        for i, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, empty/blank/very long text, unusual characters, and duplicate rows/IDs."""
    unicode_text = "Ünï code İß \U0001f600 x\x1cy\x00z \x0b\x0c\r\nA a A a A a\nA a A a A a\n\n \n<|endoftext|> #&"
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "12 34 !!",
        unicode_text,
        prose(1, 40_000),
        "x" * 70_000,
        "la " * 30_000,
    ]
    rows = documents(texts + [prose(seed, 60 + seed) for seed in range(2, 22)])
    null_id_rows = [{"doc_id": None, "text": prose(seed, 70)} for seed in (30, 31)]
    return rows + [
        rows[10],
        rows[10],
        rows[11] | {"text": prose(32, 80)},
        *null_id_rows,
        {},
    ]


def write_corpus(output_dir: Path, **rows: list[dict]) -> str:
    """Write each corpus table as Parquet and return the directory path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def create_df(
    spark: SparkSession, rows: list[dict], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame from `rows` using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def with_clashing_columns(rows: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the sentinel value "mine" for each name in `CLASHING_NAMES` and `extra_names`."""
    return rows.select(
        "*", *[F.lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    """Assert that `rows` is non-empty and the `CLASHING_NAMES` columns from `with_clashing_columns` are unchanged."""
    assert rows and all(
        row.asDict()[name] == "mine" for row in rows for name in CLASHING_NAMES
    )


def run_sql(name: str, input_dir: str) -> list[tuple]:
    """Run the named `worthline.llm` SQL query in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.register("documents", pq.read_table(f"{input_dir}/documents.parquet"))
        return conn.sql(
            files("worthline.llm").joinpath("sql", f"{name}.sql").read_text()
        ).fetchall()
