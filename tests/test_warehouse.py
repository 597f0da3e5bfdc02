"""Tests for warehouse upserts, compaction and catalog views."""

import os
import uuid
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import minutes_after_noon, day, owner, stored
from tests.support import assert_rows, assert_same_rows, assert_same_table, run_sql
from worthline.plans.compaction import CompactionError, compact
from worthline.plans.stored_totals import (
    bank_totals,
    refresh_recent_totals,
    refresh_totals,
    get_totals_table,
)
from worthline.reports.summary import filter_last_two_days
from worthline.reports.totals import sum_category_cents
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import PROVENANCE_SCHEMA, SNAPSHOT_SCHEMAS, to_ddl
from worthline.sources.table import Table
from worthline.specs import load_spec
from worthline.warehouse.layout import Warehouse
from worthline.warehouse.revision import Revision
from worthline.warehouse.upsert import AmbiguousBatchError, upsert, upsert_with_actions


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def bank_rows(spark):
    return lambda *rows: spark.createDataFrame(rows, to_ddl(SNAPSHOT_SCHEMAS["bank"]))


def test_upsert_updates_matched_and_inserts_unmatched_rows_without_deleting(
    warehouse, bank_rows
):
    history = [
        stored("A", balance=1.0),
        stored("A", balance=2.0),
        stored(None),
        stored("Sold"),
        stored("A", on=-1),
    ]
    table = warehouse.table("bank").create(bank_rows(*history))
    batch = bank_rows(
        stored("A", balance=None), stored(None, balance=5.0), stored("a", balance=6.0)
    )

    merged = upsert_with_actions(table, batch)

    expected = [("A", None, "updated")] * 2 + [
        (None, 5.0, "inserted"),
        ("a", 6.0, "inserted"),
    ]
    expected += [(None, None, "kept"), ("Sold", None, "kept"), ("A", None, "kept")]
    assert_rows(merged, "name balance action", expected)
    assert_rows(table.read(), "name balance", [row[:2] for row in expected])


def test_upsert_creates_table_is_idempotent_and_preserves_other_partitions(
    warehouse, bank_rows
):
    table = warehouse.table("bank")
    upsert(table, bank_rows(stored(on=-1, balance=1.0)))
    initial_version = table.current()
    for _ in range(2):
        upsert(table, bank_rows(stored(balance=2.0)))
    assert_rows(table.read(), "balance", [(1.0,), (2.0,)])
    assert table.current().changed_since(initial_version) == [str(day(0))]


def test_upsert_retries_after_concurrent_write_to_same_partition(
    warehouse, bank_rows, monkeypatch
):
    table = warehouse.table("bank").create(bank_rows(stored("Stored")))

    def write_after_concurrent_upsert(df, **options):
        monkeypatch.undo()
        upsert(warehouse.table("bank"), bank_rows(stored("Rival")))
        return table.write(df, **options)

    monkeypatch.setattr(table, "write", write_after_concurrent_upsert)
    upsert(table, bank_rows(stored("Own")))
    assert_rows(table.read(), "name", [("Stored",), ("Rival",), ("Own",)])


def test_partial_batch_is_cast_to_schema_and_preserves_omitted_columns(
    warehouse, bank_rows
):
    table = warehouse.table("bank").create(
        bank_rows(stored("A", iban="ZZ1", balance=1.0))
    )
    keys = bank_rows(stored("A"), stored("B"))
    upsert(
        table,
        keys.selectExpr(
            "'x' AS note", "'7' AS balance", "name", "source", "date", "owner_id"
        ),
    )
    assert dict(table.read().dtypes) == SNAPSHOT_SCHEMAS["bank"]
    assert_rows(
        table.read(), "name iban balance", [("A", "ZZ1", 7.0), ("B", None, 7.0)]
    )


def test_empty_batch_writes_nothing(warehouse, bank_rows, tmp_path):
    upsert(warehouse.table("bank"), bank_rows())
    assert list(tmp_path.iterdir()) == []


def test_upsert_rejects_multiple_source_rows_matching_one_target_row(
    warehouse, bank_rows
):
    table = warehouse.table("bank").create(bank_rows(stored("A"), stored(None)))
    with pytest.raises(AmbiguousBatchError):
        upsert(table, bank_rows(stored("A"), stored("A"), stored("B")))
    assert table.read().count() == 2
    upsert(table, bank_rows(stored("B"), stored("B"), stored(None), stored(None)))
    assert table.read().count() == 6


def test_upsert_requires_key_columns_and_non_null_date(warehouse, bank_rows):
    for batch in (bank_rows(stored()).drop("name"), bank_rows(stored(date=None))):
        with pytest.raises(ValueError):
            upsert(warehouse.table("bank"), batch)


def test_upsert_overwrites_untracked_rows_but_not_newer_fetches(
    spark, tmp_path, bank_rows
):
    table = (
        Warehouse(spark, str(tmp_path), tracked=True)
        .table("bank")
        .create(bank_rows(stored(balance=0.0)))
    )
    for fetch_id, minutes in [(5, 10), (6, 10), (9, 0), (4, 10)]:
        row = stored(
            balance=float(fetch_id),
            fetch_id=fetch_id,
            fetched_at=minutes_after_noon(minutes),
        )
        upsert(
            table,
            spark.createDataFrame(
                [row], to_ddl({**SNAPSHOT_SCHEMAS["bank"], **PROVENANCE_SCHEMA})
            ),
        )
    assert_rows(table.read(), "balance fetch_id", [(6.0, 6)])


def test_untracked_upsert_preserves_provenance_columns(spark, tmp_path, bank_rows):
    row = stored(balance=1.0, fetch_id=5, fetched_at=minutes_after_noon(0))
    tracked_table = Warehouse(spark, str(tmp_path), tracked=True).table("bank")
    upsert(tracked_table, spark.createDataFrame([row], to_ddl(tracked_table.schema)))
    upsert(Warehouse(spark, str(tmp_path)).table("bank"), bank_rows(stored("B")))
    assert_rows(tracked_table.read(), "name fetch_id", [("A", 5), ("B", None)])


def test_rejects_unknown_table_name(warehouse):
    with pytest.raises(ValueError, match="bank, stock, crypto"):
        warehouse.table("bonds")


def test_catalog_view_reflects_table_updates_and_setup_is_idempotent(
    spark, tables, tmp_path, bank_rows
):
    inputs = Inputs(
        spark,
        tables(
            owner_configs=[owner(bank_label="Cash")],
            bank_snapshots=[stored(balance=1.0)],
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path), database=f"test_{uuid.uuid4().hex}")
    view = f"{warehouse.database}.total"
    warehouse.set_up(inputs)
    assert_rows(spark.table(view), "date total_balance source", [(day(0), 1.0, "Cash")])

    upsert(
        warehouse.table("bank"),
        bank_rows(stored(balance=2.0), stored(on=1, balance=3.0)),
    )
    merged_version = warehouse.table("bank").current()
    assert_rows(spark.table(view), "date total_balance", [(day(0), 2.0), (day(1), 3.0)])

    warehouse.set_up(inputs)
    assert warehouse.table("bank").current() == merged_version
    warehouse.table("bank").replace(bank_rows(), [str(day(0))])
    assert_rows(spark.table(view), "date total_balance", [(day(1), 3.0)])
    assert warehouse.table("bank").read(version=merged_version).count() == 2


def test_catalog_matches_snapshot_schemas_and_reflects_writes_made_outside_catalog(
    spark, tables, warehouse, bank_rows, scratch
):
    catalog_warehouse = Warehouse.with_own_database(spark, warehouse.root)
    catalog_warehouse.set_up(
        Inputs(
            spark,
            tables(bank_snapshots=[stored(balance=1.0), stored("B", balance=5.0)]),
        )
    )
    for category, schema in SNAPSHOT_SCHEMAS.items():
        assert spark.table(f"{catalog_warehouse.database}.{category}").dtypes == list(
            schema.items()
        )

    upsert(warehouse.table("bank"), bank_rows(stored(balance=100.0)))
    assert_rows(
        spark.table(f"{catalog_warehouse.database}.total"), "total_balance", [(105.0,)]
    )
    patch = bank_rows(stored(balance=2.0))
    Revision(warehouse.table("bank"), None, patch.select("name"), scratch).replace_by(
        patch
    )
    assert_rows(
        spark.table(f"{catalog_warehouse.database}.total"), "total_balance", [(7.0,)]
    )


def test_upsert_with_actions_writes_rows_once(warehouse, bank_rows, monkeypatch):
    table = warehouse.table("bank").create(bank_rows(stored()))
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writes.append(original_write(writer, path)),
    )
    assert (
        upsert_with_actions(table, bank_rows(stored(), stored("B"))).count() == 2
        and len(writes) == 1
    )
    assert "action" not in table.read().columns


def test_catalog_supports_relative_warehouse_path_with_space(spark, tables, tmp_path):
    warehouse = Warehouse.with_own_database(
        spark, os.path.relpath(tmp_path / "our money")
    )
    warehouse.set_up(
        Inputs(spark, os.path.relpath(tables(bank_snapshots=[stored(balance=1.0)])))
    )
    assert_rows(spark.table(f"{warehouse.database}.total"), "total_balance", [(1.0,)])


def test_catalog_view_matches_total_report(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database=f"test_{uuid.uuid4().hex}")
    warehouse.set_up(Inputs(spark, odd_dir))
    assert_same_table(
        spark.table(f"{warehouse.database}.total").toArrow(),
        run_sql(load_spec("total_view"), odd_dir),
    )


def test_compaction_removes_only_exact_duplicates_and_sorts_by_source(
    warehouse, bank_rows
):
    rows = [
        stored(source="b"),
        stored(source="b"),
        stored(source="a", balance=1.0),
        stored(source="a"),
    ]
    table = warehouse.table("bank").create(bank_rows(*rows))
    for _ in range(2):
        compact(table)
        assert [row.source for row in table.read().collect()] == ["a", "a", "b"]


def test_compaction_is_not_committed_on_data_loss(warehouse, bank_rows, monkeypatch):
    table = warehouse.table("bank").create(bank_rows(stored("A"), stored("B")))
    initial_version = table.current()
    original_write = table.write
    monkeypatch.setattr(
        table, "write", lambda df, **options: original_write(df.limit(1), **options)
    )
    with pytest.raises(CompactionError):
        compact(table)
    assert table.current() == initial_version


def test_stored_totals_refresh_only_affected_partitions(warehouse, bank_rows):
    history = bank_rows(
        stored(on=-1, balance=1.0), stored(balance=2.0), stored(owner_id=2, balance=3.0)
    )
    bank = warehouse.table("bank").create(history)
    totals = get_totals_table(warehouse).create(bank_totals(history))
    initial_version = totals.current()
    batch = bank_rows(stored("B", balance=10.0))
    upsert(bank, batch)
    for _ in range(2):
        refresh_totals(totals, bank, batch)
        assert_rows(
            totals.read(), "owner_id total_balance", [(1, 1.0), (1, 12.0), (2, 3.0)]
        )
    assert totals.current().changed_since(initial_version) == [str(day(0))]


def test_recent_totals_match_full_recompute_after_out_of_order_upserts(
    warehouse, bank_rows
):
    rng = Random(1)
    for day_offsets in ([3, 4], [0], [5], [4], [9], [8, 2]):
        rows = [
            stored(
                rng.choice("AB"),
                offset,
                owner_id=owner_id,
                balance=float(rng.randint(1, 99)),
            )
            for offset in day_offsets
            for owner_id in rng.sample(range(12), 6)
        ]
        upsert(warehouse.table("bank"), bank_rows(*rows))
        recomputed = filter_last_two_days(sum_category_cents(warehouse.holdings()))
        assert_same_rows(
            refresh_recent_totals(warehouse).collect(), recomputed.collect()
        )


def test_recent_totals_read_only_changed_partitions(warehouse, bank_rows, monkeypatch):
    warehouse.table("bank").create(
        bank_rows(*[stored(on=offset, balance=1.0) for offset in range(5)])
    )
    refresh_recent_totals(warehouse)
    upsert(warehouse.table("bank"), bank_rows(stored(on=5, balance=2.0)))

    dates_read = set()
    original_read_folders = Table.read_folders

    def spy(table, folders, *args):
        dates_read.update(folders if table.date_column else [])
        return original_read_folders(table, folders, *args)

    monkeypatch.setattr(Table, "read_folders", spy)
    assert_rows(
        refresh_recent_totals(warehouse),
        "date cents",
        [(day(4), 100.0), (day(5), 200.0)],
    )
    assert dates_read == {str(day(5))}
