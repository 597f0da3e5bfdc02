"""Helpers for running Spark jobs and DuckDB queries, and comparing results regardless of row order."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from worthline.jobs import Job
from worthline.sources.schemas import TABLE_SCHEMAS

# Operators that do not scale: Cartesian products, nested loop joins and Python UDFs (except YAML parsing).
FORBIDDEN_PLAN_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython(?! \[read_yaml)|InPandas"
)


def submit_selected_jobs(
    spark: SparkSession, request: pytest.FixtureRequest, jobs: Mapping[str, Job]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the job for each selected test in the module and yield the futures keyed by `name` and `folder`.

    Query planning dominates runtime on small tables, so running jobs concurrently is much faster.
    A job fails if it writes or returns a DataFrame whose plan contains a forbidden operator.
    """
    write_parquet = DataFrameWriter.parquet

    def validate_plan(df: DataFrame) -> DataFrame:
        forbidden_operators = FORBIDDEN_PLAN_OPERATORS.findall(physical_plan(df))
        assert not forbidden_operators, f"the plan has {forbidden_operators}"
        return df

    def validate_and_write(writer: DataFrameWriter, path: str) -> None:
        validate_plan(writer._df)
        write_parquet(writer, path)

    def run_job(name: str, data_dir: str) -> pa.Table:
        return validate_plan(jobs[name](spark, data_dir)).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", validate_and_write)
        yield {
            (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, with a floating-point tolerance well below one cent."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}, among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, columns: str, expected: Iterable) -> None:
    """Assert that selecting the space-separated `columns` returns the expected tuples in any order."""
    assert_same_rows(df.select(*columns.split()).collect(), expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `df` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return the shuffle exchange nodes in its final plan."""
    df.collect()
    shuffle_nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            shuffle_nodes.append(node)
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_nodes


def count_shuffled_rows(dfs: Iterable[DataFrame], column: str) -> int:
    """Execute the DataFrames and count the rows written by shuffles whose schema includes `column`."""
    nodes = [
        node
        for df in dfs
        for node in collect_shuffle_nodes(df)
        if column in list(node.schema().fieldNames())
    ]
    return sum(node.metrics().apply("shuffleRecordsWritten").value() for node in nodes)


def _normalize_value(value):
    if isinstance(value, dict):
        value = value.values()
    elif isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    elif not isinstance(value, (list, tuple)):
        return value
    return tuple(map(_normalize_value, value))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact-valued columns first so that floating-point error cannot misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)], repr(row)


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-8)
    return one == other
