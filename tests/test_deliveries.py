"""Tests for incremental file discovery without rereading old payloads."""

import os

from tests.rows import day, make_payload_row, write_table
from tests.support import assert_rows
from worthline.sources.inputs import Inputs
from worthline.warehouse.deliveries import deliveries
from worthline.warehouse.layout import Warehouse


def test_detects_backdated_and_modified_files_and_skips_unchanged_files(
    spark, tmp_path
):
    feed_dir = tmp_path / "bank_payloads.parquet"
    feed_dir.mkdir()

    def write_payload_file(name, mtime, *day_offsets):
        write_table(
            feed_dir / name,
            "bank_payloads",
            [
                make_payload_row(i, date=day(offset))
                for i, offset in enumerate(day_offsets)
            ],
        )
        os.utime(feed_dir / name, (mtime, mtime))

    def assert_payload_counts(*expected):
        actual = deliveries(
            Inputs(spark, str(tmp_path)), Warehouse(spark, str(tmp_path)), "bank"
        )
        assert_rows(
            actual.filter("date IS NOT NULL"),
            "date answers",
            [(day(offset), count) for offset, count in expected],
        )

    write_payload_file("first file.parquet", 2000, 0, 0)
    write_payload_file("second.parquet", 3000, 1)
    write_payload_file("empty.parquet", 500)
    assert_payload_counts((0, 2), (1, 1))

    write_payload_file("backdated.parquet", 1000, 2)
    assert_payload_counts((0, 2), (1, 1), (2, 1))

    # Corrupt the file but preserve its size and mtime, so that rereading it would fail.
    processed_file = feed_dir / "first file.parquet"
    processed_file.write_bytes(bytes(processed_file.stat().st_size))
    os.utime(processed_file, (2000, 2000))
    write_payload_file("second.parquet", 4000, 1, 1, 1)
    assert_payload_counts((0, 2), (1, 3), (2, 1))
