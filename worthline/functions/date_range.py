"""Predicates on the `date` column that Spark can push down to skip files."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """Inclusive YYYY-MM-DD bounds. A bound that is None or empty leaves that side unbounded."""

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        for bound in filter(None, (self.start, self.end)):
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", bound):
                raise ValueError(f"{bound!r} is not a date of the form YYYY-MM-DD")
            date.fromisoformat(bound)

    def __contains__(self, day: str) -> bool:
        return (self.start or day) <= day <= (self.end or day)

    def holds_date(self) -> Column:
        """Return a predicate that checks whether the `date` column is within the range."""
        predicates = [
            f"date {op} DATE '{bound}'"
            for op, bound in ((">=", self.start), ("<=", self.end))
            if bound
        ]
        return F.expr(" AND ".join(predicates) or "true")


ALL_DATES = DateRange()


def is_date_in(dates: Collection[str]) -> Column:
    """Return a predicate that checks whether the `date` column is one of the given YYYY-MM-DD dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"date IN ({date_literals})" if dates else "false")
