"""Money and number helpers.

Prices and subtotals are stored as floats.  Sums of money are taken exactly:
each value is first fixed at two decimals as a ``decimal(18,2)``, summed as a
decimal, and turned into a double only at the end, so results do not depend on
how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """A float amount fixed at two decimals (half up), as an exact decimal."""
    return _col(c).cast(MONEY)


def cents_or_zero(c) -> Column:
    """Like :func:`cents`, with a missing amount counted as zero."""
    return F.coalesce(cents(c), F.lit(0).cast(MONEY))


def money_double(c) -> Column:
    """An exact decimal amount rounded to cents and returned as a double."""
    return F.round(_col(c), 2).cast("double")


def int_or_null(c) -> Column:
    """Text read as an int, null when it is not an integer (no exception)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
