"""Helpers for combining row-level boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or '' if there are none."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, each predicate can be pushed down."""
    return reduce(operator.and_, map(F.isnotnull, columns))
