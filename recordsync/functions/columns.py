"""Column expressions.  All are built-in Spark expressions, so they stay in
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Audit times stored as text always carry six fraction digits.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_text(run_at: datetime) -> str:
    """A run time as stored text with six fraction digits."""
    return run_at.strftime("%Y-%m-%d %H:%M:%S.%f")


def run_timestamp(run_at: datetime | None = None) -> Column:
    """The run time as a ``timestamp_ntz`` literal.

    One value is fixed per run so that every row of the run carries the same
    time; ``None`` reads the clock once, at query start.
    """
    if run_at is None:
        return F.localtimestamp()
    return F.lit(run_text(run_at)).cast("timestamp_ntz")


def flag_equal(left: Column | str, right: Column | str) -> Column:
    """True when both sides hold the same value; NULL on either side is false."""
    return F.coalesce(_col(left) == _col(right), F.lit(False))


def hierarchy_path(levels: list[str], sep: str = ">") -> Column:
    """Join levels into one path text; a NULL level leaves an empty slot.

    ``array_join`` with a NULL replacement keeps the slot (``a>>c``), where
    ``concat`` would give NULL and ``concat_ws`` would drop the slot.
    """
    return F.array_join(F.array(*[F.col(c) for c in levels]), sep, "")


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity, NULL when either is NULL."""
    return _col(price) * _col(quantity)


def tidy(column: Column | str) -> Column:
    """Text with surrounding blanks removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(column)))
