"""Numeric expressions for ratios, prices and the fixed-point scores used to compare squads."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    raise_error,
    try_divide,
    when,
)

from touchline.rules import MATCH_MINUTES, TENTHS_PER_UNIT

SCORE_SCALE = 1_000_000


def ratio(numerator: Column, divisor: Column) -> Column:
    """Divide two columns, returning null for 0/0 and infinity with the sign of x for any other x/0."""
    infinity = when(numerator > 0, math.inf).when(numerator < 0, -math.inf)
    return when(divisor == 0, infinity).otherwise(try_divide(numerator, divisor))


def per_90(amount: Column) -> Column:
    """Return ``amount`` per 90 minutes played, or null if the ``minutes`` column is zero or null."""
    return try_divide(amount.cast("double") * MATCH_MINUTES, col("minutes"))


def to_budget_units(price_tenths: Column) -> Column:
    """Convert a price from tenths to budget units."""
    return price_tenths / TENTHS_PER_UNIT


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN."""
    return when(F.abs(value) < math.inf, value)


def to_millionths(value: Column) -> Column:
    """Convert ``value`` to integer millionths, stored as a double to avoid 64-bit overflow; null if not finite.

    Integer sums are exact, so the optimal squad does not depend on summation order.
    """
    scaled = finite_or_null(value.cast("double")) * SCORE_SCALE + 0.5
    return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(scaled)


def to_score(value: Column) -> Column:
    """Return :func:`to_millionths` as a 64-bit integer, failing the job on overflow."""
    millionths = to_millionths(value)
    overflow_error = raise_error(
        concat(lit("too large for a 64-bit score: "), value.cast("string"))
    )
    return when(F.abs(millionths) >= 2.0**63, overflow_error).otherwise(
        millionths.cast("long")
    )


def from_score(score: Column) -> Column:
    """Convert a fixed-point score, or a sum of scores, back to its original scale."""
    return score.cast("double") / SCORE_SCALE


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given bounds, mapping null to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def array_sum(array_col: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(array_col, lit(0).cast("long"), lambda acc, x: acc + x)
