"""Helpers for boolean and conditional column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, col, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*column_names: str) -> Column:
    """Check that all the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true, in argument order."""
    return array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def switch(selector: Column, cases: Mapping[str, Column | int]) -> Column:
    """Return the value in ``cases`` whose key equals ``selector``, or null if no key matches."""
    case_expr = when(lit(False), None)
    for key, value in cases.items():
        case_expr = case_expr.when(selector == key, value)
    return case_expr
