"""Tests for publishing datasets and reading a single household from them."""

import re

import pytest

from tests.rows import day, owner, make_registry_row, stored
from tests.support import assert_rows, physical_plan
from worthline import cli
from worthline.functions.date_range import DateRange
from worthline.plans.households import Datasets
from worthline.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, tables):
    configs = [
        owner(1),
        owner(2),
        *[owner(i, schema_id=f"s{i}") for i in range(3, 20)],
        owner(20, project_id=""),
    ]
    snapshots = [
        stored(on=offset, owner_id=i, balance=i + offset + 1.0)
        for i in range(1, 22)
        for offset in (-1, 0)
    ]
    registry = [make_registry_row(i, owner_id=i) for i in range(1, 21)]
    return Inputs(
        spark,
        tables(
            owner_configs=configs, account_registry=registry, bank_snapshots=snapshots
        ),
    )


def test_household_read_prunes_buckets_and_publish_is_idempotent(
    spark, inputs, tmp_path, capsys
):
    datasets = Datasets(spark, str(tmp_path))
    datasets.publish(inputs)
    published_paths = set(tmp_path.rglob("*"))
    datasets.publish(inputs)
    assert set(tmp_path.rglob("*")) == published_paths

    household = datasets.of_owner(1)
    assert_rows(
        household.totals(DateRange(str(day(0)))), "owner_id total_balance", [(1, 2.0)]
    )
    assert (
        len(household.holdings.inputFiles())
        == 1
        < len(datasets.read("bank").inputFiles())
    )
    assert re.search(
        r"PushedFilters: \[[^]]*owner_id", physical_plan(household.holdings)
    )
    assert_rows(
        datasets.of_dataset("p", "s").summary(),
        "owner_id change_pct",
        [(1, 100.0), (2, 50.0)],
    )
    assert_rows(
        datasets.read("withheld"),
        "owner_id reason",
        [(20, "no_project_id"), (21, "no_configuration")],
    )
    with pytest.raises(LookupError):
        datasets.of_owner(20)

    assert (
        cli.main(["household", "summary", "--datasets", str(tmp_path), "--owner", "2"])
        == 0
    )
    assert capsys.readouterr().out.splitlines()[1:] == [
        "2,bank-accounts,2025-04-01,3.0,2.0,1.0,50.0"
    ]
