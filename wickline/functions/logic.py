"""Helpers for combining conditions and avoiding repeated evaluation of expensive expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def dot(columns: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the named columns."""
    terms = zip(columns, weights, strict=True)
    return F.expr(
        " + ".join(f"`{name}` * double('{float(weight)}')" for name, weight in terms)
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it, even inside a conditional branch."""
    return F.transform(F.array(value), body)[0]


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap `columns` in a generator to block predicate pushdown.

    Spark pushes a filter below a plain projection by inlining the projected expressions, which
    would parse each JSON string once per reference. It does not do so through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
