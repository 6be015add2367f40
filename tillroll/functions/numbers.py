"""Numeric helpers for parsing amounts from OCR text and rounding report values."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tillroll.functions.text import ColumnOrName, as_column, as_text

_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
_ZERO_PATTERN = r"\A\s*+[+-]?(0++\.?0*+|\.0++)([eE][+-]?[0-9]++)?\s*+\z"


def parse_amount(value: ColumnOrName) -> Column:
    """Parse text such as '2', '.50' or ' -1 ' as a double. Return null for text like '$4.50', '4,50' or '2 ea'."""
    text = as_text(value)
    # Adding 0.0 normalizes -0.0 to 0.0.
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double") + 0.0)


def any_zero(*values: ColumnOrName) -> Column:
    """Check whether any string or numeric value represents zero. Null and unparseable values do not count."""
    conditions = (as_text(value).rlike(_ZERO_PATTERN) for value in values)
    return coalesce(reduce(operator.or_, conditions), lit(False))


def percent_to_goal(actual: ColumnOrName, goal: ColumnOrName) -> Column:
    """Return `actual` as an uncapped percentage of `goal`, or null if `goal` is zero.

    Rounds half up to two decimal places. Uses decimal division so floating-point error cannot affect ties.
    """
    scaled_actual = coalesce(as_column(actual), lit(0)) * lit(Decimal(100))
    return F.round(try_divide(scaled_actual, as_column(goal)), 2).cast("double")
