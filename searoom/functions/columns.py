"""Column helpers for numeric parsing, predicates and aggregations."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(value) < float("inf"), as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal notation, else return null. A plain cast also accepts `12f` and `0x1p3`."""
    text = as_column(text)
    # These checks are much cheaper than a regex or a failed cast on non-numeric text.
    is_decimal = (
        text.substr(-1, 1).between(".", "9") & ~text.contains("p") & ~text.contains("P")
    )
    return when(is_decimal, text.try_cast("double"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse like `parse_number`, but also return null if the value overflows to infinity."""
    return finite(parse_number(text))


def evaluate_once(*columns: ColumnOrName) -> Column:
    """Wrap columns in a generator so they are evaluated once per row despite downstream filters.

    Predicate pushdown inlines a projected expression into each filter that uses it, which is
    expensive for parsing and long formulas. Spark cannot push such a filter below a generator.
    """
    return inline(array(struct(*columns)))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that is false or null for a row, or null if all pass."""
    return coalesce(*(when(~is_true(rule), name) for name, rule in rules.items()))


def least_by(*columns: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: return the group's minimum struct of `columns`, with nulls first.

    Unlike a ranking window, this is partially aggregated before the shuffle, so skewed groups add
    no extra cost. Unlike `first`, it doesn't depend on row order.
    """
    row = struct(*columns)
    return F.min(row if where is None else when(where, row))


def greatest_by(*columns: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: return the group's maximum struct of `columns`. See `least_by`."""
    row = struct(*columns)
    return F.max(row if where is None else when(where, row))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: return the sum over rows matching `where`, or 0 if there are none."""
    amount = as_column(amount)
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def weighted_mean(value: ColumnOrName, weight: Column) -> Column:
    """Aggregate function: return the weighted mean, or null if the total weight is zero or null.

    `value` must be non-null.
    """
    return try_divide(F.sum(weight * as_column(value)), F.sum(weight))
