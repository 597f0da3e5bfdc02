"""Tests that table writes are atomic and modify only their target date partitions."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import day
from tests.support import assert_rows
from worthline.session import run_concurrently
from worthline.sources.scratch import Scratch, scratch_cleanup
from worthline.sources.table import (
    ROW_LOCATION_SCHEMA,
    MAX_FOLDERS_PER_DATE,
    ConcurrentWriteError,
    Table,
)

FIRST, SECOND = str(day(0)), str(day(1))


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(
        [(day(day_offset), n) for day_offset, n in rows], "date date, n int"
    )


@pytest.fixture
def table(spark, tmp_path, dated):
    return Table(spark, str(tmp_path), {"date": "date", "n": "bigint"}).create(
        dated((0, 1), (1, 2))
    )


def test_missing_table_reads_as_empty_but_cannot_be_opened(spark, tmp_path):
    assert Table(spark, str(tmp_path), {"date": "date"}).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path))


def test_create_preserves_existing_rows_and_open_loads_schema(spark, table, dated):
    table.create(dated((0, 9)))
    reopened_df = Table.open(spark, table.path).read()
    assert reopened_df.dtypes == [("date", "date"), ("n", "bigint")]
    assert_rows(reopened_df, "n", [(1,), (2,)])


def test_concurrent_creates_load_initial_rows_once(spark, tmp_path, dated):
    table = Table(spark, str(tmp_path), {"date": "date", "n": "bigint"})
    run_concurrently(spark, [lambda: table.create(dated((0, 1)))] * 3)
    assert_rows(table.read(), "n", [(1,)])


def test_replace_does_not_affect_other_partitions_or_existing_readers(table, dated):
    previous_version = table.current()
    snapshot_df = table.read()
    new_version = table.replace(dated((1, 5)), [SECOND])
    assert new_version.changed_since(previous_version) == [SECOND]
    assert_rows(table.read(), "n", [(1,), (5,)])
    assert_rows(snapshot_df, "n", [(1,), (2,)])


def test_replace_with_no_rows_clears_partition(table, dated):
    table.replace(dated(), [FIRST])
    assert_rows(table.read(), "n", [(2,)])


def test_replace_rejects_rows_outside_target_partitions(table, dated):
    with pytest.raises(ValueError, match="outside"):
        table.replace(dated((0, 7)), [SECOND])
    assert_rows(table.read(), "n", [(1,), (2,)])


def test_unpublished_files_are_not_visible(table, dated):
    table.write(dated((0, 7), (5, 7)))
    assert_rows(table.read(), "n", [(1,), (2,)])


def test_append_preserves_existing_rows(table, dated):
    version = table.append(dated((0, 3)))
    assert_rows(table.read(), "n", [(1,), (2,), (3,)])
    assert [len(version.folders[date]) for date in (FIRST, SECOND)] == [2, 1]


@pytest.mark.parametrize("date_column", ["date", None])
def test_repeated_patches_do_not_rewrite_base_files(spark, tmp_path, date_column):
    def make_range_df(*bounds):
        return spark.range(*bounds, numPartitions=1).selectExpr(
            f"DATE '{FIRST}' AS date", "id AS n"
        )

    table = Table(
        spark, str(tmp_path), {"date": "date", "n": "bigint"}, date_column
    ).create(make_range_df(50_000))
    (initial_folders,), num_patches = (
        table.current().folders.values(),
        MAX_FOLDERS_PER_DATE + 2,
    )
    for step in range(num_patches):
        # Each patch deletes one row from the initial load and the row inserted by the previous patch.
        base_version = table.current()
        deleted_df = table.read_folders(
            base_version.folders, ROW_LOCATION_SCHEMA
        ).filter(f"n IN ({step}, {-step})")
        (current_folders,) = table.patch(
            base_version, make_range_df(-step - 1, -step), deleted_df
        ).folders.values()
        assert (
            current_folders[:1] == initial_folders
            and len(current_folders) <= MAX_FOLDERS_PER_DATE
        )

    expected = [(n,) for n in (-num_patches, *range(num_patches, 50_000))]
    assert_rows(table.read(), "n", expected)
    table.fold_patches()
    assert_rows(
        spark.read.parquet(*table.paths(table.current().folders)), "n", expected
    )


def test_repeated_appends_trigger_compaction(table, dated):
    appended_values = range(10, 12 + MAX_FOLDERS_PER_DATE)
    folder_counts = [
        len(table.append(dated((0, n))).folders[FIRST]) for n in appended_values
    ]
    assert max(folder_counts) == MAX_FOLDERS_PER_DATE and folder_counts[-1] == 3
    assert_rows(table.read(), "n", [(n,) for n in (1, 2, *appended_values)])


def test_current_returns_latest_version_even_after_oldest_is_deleted(table, tmp_path):
    for version_number in range(2, 20):
        table.publish(table.current(), {})
        assert table.current().number == version_number
    shutil.rmtree(min((tmp_path / "versions").iterdir()))
    assert table.current().number == 19


def test_retires_only_folders_unreferenced_by_retained_versions(table, dated):
    first_version = table.current()
    second_version = table.replace(dated((0, 7)), [FIRST])
    table.replace(dated((0, 8)), [FIRST])
    table.write(dated((0, 9)))

    superseded = [
        table.paths({FIRST: version.folders[FIRST]})[0]
        for version in (first_version, second_version)
    ]
    assert [table.retired_folders(num_retained) for num_retained in (1, 2, 3, 9)] == [
        sorted(superseded),
        superseded[:1],
        [],
        [],
    ]


def test_writers_conflict_only_on_overlapping_partitions(table, dated):
    base_version = table.current()
    table.replace(dated((0, 7)), [FIRST], base_version)
    table.replace(dated((1, 8)), [SECOND], base_version)
    with pytest.raises(ConcurrentWriteError):
        table.replace(dated((0, 9)), [FIRST], base_version)
    assert_rows(table.read(), "n", [(7,), (8,)])


def test_concurrent_writers_do_not_lose_versions(spark, table):
    base_version = table.current()
    run_concurrently(
        spark,
        [
            lambda n=n: table.publish(base_version, {}, {f"writer {n}": n})
            for n in range(8)
        ],
    )
    assert sorted(table.current().progress.values()) == list(range(8))


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    retained_scratch = Scratch(session, "job")
    retained_scratch.stage(session.range(1))
    with Scratch(session, "job") as scoped_scratch:
        assert scoped_scratch.stage(session.range(3)).count() == 3
    assert list(tmp_path.glob("worthline/*")) == [Path(retained_scratch.path)]


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_cleanup_deletes_only_scratch_folders_created_in_its_scope(spark, scratch):
    existing_df = scratch.stage(spark.range(2))
    with scratch_cleanup():
        scoped_scratch = Scratch(spark, "job")
        scoped_scratch.stage(spark.range(1))
        assert scoped_scratch.names()
    assert not scoped_scratch.names() and existing_df.count() == 2
