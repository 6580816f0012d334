"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return all_of(col(column).isNotNull() for column in columns)
