"""Time series helpers for previous-day, next-event and point-in-time lookups."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from worthline.functions.utc import time_bucket
from worthline.operators.relational import skew_safe_join

_BUCKET_DURATION = timedelta(days=1)


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date. Intended for data with few rows per key and date."""
    return Window.partitionBy(*keys).orderBy("date")


def previous_day_value(value: Column | str, window: WindowSpec) -> Column:
    """Return the previous calendar day's value, or null if that day has no row. Expects one row per key and date."""
    return F.when(
        F.lag("date").over(window) == F.date_sub("date", 1), F.lag(value).over(window)
    )


def with_next_event(
    events: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add `next`, a struct of the `fields` of the key's next event, or null for its last event.

    Events are ordered by `fields`, which must start with a timestamp and be unique within a key. They are
    sorted in daily buckets, and only each bucket's first event is sorted across buckets, so a long series
    is distributed over many tasks.
    """
    event = F.struct(*fields)
    bucketed = events.withColumn("_slot", time_bucket(fields[0], _BUCKET_DURATION))
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*fields)
    next_bucket_events = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(event).alias("_first"))
        .select(*keys, "_slot", F.lead("_first").over(key_window).alias("_after_slot"))
    )
    with_next = bucketed.withColumn("next", F.lead(event).over(bucket_window))
    return (
        skew_safe_join(with_next, next_bucket_events, [*keys, "_slot"])
        .withColumn("next", F.coalesce("next", "_after_slot"))
        .drop("_slot", "_after_slot")
    )
