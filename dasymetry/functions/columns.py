"""Column helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def strict_sum(col: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL.

    Spark's `sum` skips NULLs; the estimate must instead report a missing
    value when any contribution is missing, so one unknown unit count spoils
    its zone rather than silently shrinking it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def prefix(col: Column | str, n: int) -> Column:
    """First n characters of an id, NULL when the id is NULL or shorter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(num, den)


def is_digits(col: Column | str, n: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(rf"^[0-9]{{{n}}}$"), F.lit(False))


def split_measure(name: Column) -> Column:
    """Measure part of a `<measure>_<year>` name: all but the last five characters."""
    return F.substring(name, F.lit(1), F.length(name) - 5)


def split_year(name: Column) -> Column:
    """Year part of a `<measure>_<year>` name: the last four characters, as int."""
    return F.right(name, F.lit(4)).cast("int")
