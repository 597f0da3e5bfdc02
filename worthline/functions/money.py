"""Money arithmetic.

Row-level amounts round half to even; sums and differences round half away from zero. Totals are represented
as whole cents stored in doubles. They add and subtract exactly up to 2^53 and, unlike decimals or
longs, do not overflow on the extremely large balances that some tokens report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_amount(amount: str) -> Column:
    """Round a row-level amount (a column name or SQL expression) to cents, half to even.

    `bround` converts through a decimal string, which is slow, so it is used only near a tie or for very large amounts.
    """
    cents = f"(({amount}) * 100)"
    can_use_rint = f"abs({cents}) < 1e11 AND abs({cents} - rint({cents})) < 0.499D"
    # Adding zero normalises -0.0 to 0.0.
    return F.expr(f"if({can_use_rint}, rint({cents}) / 100 + 0, bround({amount}, 2))")


def exact_sum_sql(value: str, decimals: int) -> str:
    """Build SQL for the unrounded sum of the expression `value`, in units of 10^-decimals.

    Whole units and millionths of a unit are summed separately. Both are integers, so the result does not
    depend on row order. It is null if all values are null.
    """
    units = f"(({value}) * 1e{decimals})"
    return f"(sum(rint({units})) + sum(rint(({units} - rint({units})) * 1e6)) / 1e6)"


def scaled_sum_sql(value: str, decimals: int) -> str:
    """Build SQL for the sum of the expression `value`, rounded to a whole number of 10^-decimals units."""
    return f"round({exact_sum_sql(value, decimals)})"


def sum_cents_or_null(value: str) -> Column:
    """Sum a column or SQL expression in whole cents; null if there are no non-null values."""
    return F.expr(scaled_sum_sql(value, 2))


def sum_cents(value: str) -> Column:
    """Sum a column or SQL expression in whole cents; 0 if there are no non-null values."""
    return F.expr(f"coalesce({scaled_sum_sql(value, 2)}, 0D)")


def sum_money(value: str) -> Column:
    """Sum a column or SQL expression and round to cents; 0 if there are no non-null values."""
    return from_cents(sum_cents(value))


def sum_money_or_null(value: str) -> Column:
    """Sum a column or SQL expression and round to cents; null if there are no non-null values."""
    return from_cents(sum_cents_or_null(value))


def to_cents(amount: Column) -> Column:
    """Convert a sum or difference to whole cents, removing floating-point noise first so it cannot affect ties."""
    return F.round(F.rint(amount * 1e8) / 1e6)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return (F.col(cents) if isinstance(cents, str) else cents) / 100


def change_pct(change: Column, baseline: Column) -> Column:
    """Return `change` as a percentage of `baseline`, or 0 if the baseline is null or not positive."""
    return F.when(baseline > 0, F.try_divide(change, baseline) * 100).otherwise(0.0)
