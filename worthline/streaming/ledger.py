"""Streaming state stored in day-partitioned tables, so late data is never dropped.

Spark's stateful operators either drop rows behind the watermark or keep every key in the state store
indefinitely. Instead, the minimal facts a report needs are stored in a ledger table partitioned by `day`. Each batch
recomputes only its own keys and writes only the changes. Old partitions are not read unless late data affects them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.relational import union_all
from worthline.sources.scratch import Scratch
from worthline.sources.table import Progress, Table, collect_distinct_dates, empty_frame
from worthline.streaming.runner import StreamJob
from worthline.warehouse.revision import Revision

_LAST_BATCH, _QUERY = "last_batch", "query"


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's tables were written under a different checkpoint, so batch IDs are not comparable."""


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch of the running query has already been committed to the table."""
    progress = table.current().progress
    query_id = _get_current_query_id(table.spark)
    if query_id and progress.get(_QUERY, query_id) != query_id:
        raise CheckpointMismatchError(
            f"{table.path} has outlived its checkpoint; start the stream in a new folder"
        )
    return progress.get(_LAST_BATCH, -1) >= batch_id


def build_batch_progress(table: Table, batch_id: int) -> Progress:
    """Build the progress metadata to commit together with a batch's changes."""
    query_id = _get_current_query_id(table.spark)
    return (
        {_LAST_BATCH: batch_id, _QUERY: query_id}
        if query_id
        else {_LAST_BATCH: batch_id}
    )


@dataclass(frozen=True)
class Monitor:
    """A report maintained incrementally from streams of the input `tables`.

    `facts` transforms those streams, row by row, into facts with a `day` column. Facts with different `keys` are
    independent. `report` computes the report rows for a set of keys and days from all of their facts.

    If facts depend on each other across days, `refile` links them and reassigns each to the last day it
    affects. A batch then recomputes its keys in every partition from its earliest day onward.

    For a report that is additive across keys, `sums` lists the additive columns. Each batch applies its delta to them.
    """

    tables: tuple[str, ...]
    keys: tuple[str, ...]
    facts: Callable[..., DataFrame]
    report: Callable[[DataFrame], DataFrame]
    refile: Callable[[DataFrame], DataFrame] | None = None
    sums: tuple[str, ...] = ()

    def job(self, state_dir: str, *streams: DataFrame) -> StreamJob:
        """Build the job from one stream per input table, with its ledger, report and checkpoint under `state_dir`."""
        facts = self.facts(*streams)
        spark = facts.sparkSession
        empty_facts = empty_frame(spark, dict(facts.dtypes))
        empty_ledger = self.refile(empty_facts) if self.refile else empty_facts
        ledger = Table(spark, f"{state_dir}/ledger", dict(empty_ledger.dtypes), "day")
        report = Table(
            spark, f"{state_dir}/report", dict(self.report(empty_ledger).dtypes), "day"
        ).create()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not is_batch_committed(ledger, batch_id):
                with Scratch(spark, "facts") as scratch:
                    self._absorb(
                        scratch.stage(batch), batch_id, ledger, report, scratch
                    )

        return StreamJob(facts, process_batch, f"{state_dir}/checkpoint")

    def read(self, spark: SparkSession, state_dir: str) -> DataFrame:
        """Read the current report under `state_dir`."""
        return Table.open(spark, f"{state_dir}/report").read().drop("day")

    def _absorb(
        self,
        facts: DataFrame,
        batch_id: int,
        ledger: Table,
        report: Table,
        scratch: Scratch,
    ) -> None:
        """Apply a batch to the report and ledger. The ledger is written last, so a replay sees its pre-batch state."""
        if not (days := collect_distinct_dates(facts, "day")):
            return
        if self.refile:
            days = [day for day in ledger.current().folders if day >= days[0]]
        affected_keys = facts.select(*self.keys)
        ledger_revision = Revision(ledger, days, affected_keys, scratch)
        combined_facts = ledger_revision.rows.select(*facts.columns).union(facts)
        if self.refile:
            combined_facts = scratch.stage(self.refile(combined_facts))

        if not is_batch_committed(report, batch_id):
            if self.sums:
                report_revision, report_rows = self._with_difference(
                    report, days, ledger_revision.rows, combined_facts, scratch
                )
            else:
                report_revision = Revision(report, days, affected_keys, scratch)
                report_rows = self.report(combined_facts)
            report_revision.replace_by(
                report_rows, build_batch_progress(report, batch_id)
            )
        if self.refile:
            ledger_revision.change_to(
                combined_facts, build_batch_progress(ledger, batch_id)
            )
        else:
            ledger.append(facts, build_batch_progress(ledger, batch_id))

    def _with_difference(
        self,
        report: Table,
        days: list[str],
        facts_before: DataFrame,
        facts_after: DataFrame,
        scratch: Scratch,
    ) -> tuple[Revision, DataFrame]:
        group_columns = [name for name in report.schema if name not in self.sums]
        retractions = self.report(facts_before).withColumns(
            {name: -F.col(name) for name in self.sums}
        )
        delta = scratch.stage(self.report(facts_after).union(retractions))
        revision = Revision(report, days, delta.select(*group_columns), scratch)
        totals = [F.sum(name).alias(name) for name in self.sums]
        return revision, union_all([revision.rows, delta]).groupBy(*group_columns).agg(
            *totals
        )


def _get_current_query_id(spark: SparkSession) -> str | None:
    """Return the ID of the query whose batch this thread is processing. It is stable for the checkpoint's lifetime."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")
