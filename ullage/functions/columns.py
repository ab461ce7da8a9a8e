"""Shared helpers for building column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def row_count(name: str) -> Column:
    """Return a row count aggregate aliased to ``name``."""
    return F.count("*").alias(name)


def round_for_report(value: Column | str, decimals: int) -> Column:
    """Round a value for reporting, converting negative zero to zero."""
    return F.round(value, decimals) + 0.0


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def row_median(*values: Column) -> Column:
    """Return the row-wise median of the non-null values, averaging the middle two for an even count."""
    non_null_count = sum(value.isNotNull().cast("int") for value in values)
    sorted_nulls_last = F.sort_array(F.array(*values), asc=False)
    lower, upper = (
        F.get(sorted_nulls_last, F.shiftright(count, 1))
        for count in (non_null_count, non_null_count - 1)
    )
    return (lower + upper) / 2


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Filtering on this early lets branches share a shuffle.

    A join adds not-null filters on its keys only to its own branch of the plan, and Spark reuses
    an exchange only between identical branches.
    """
    return reduce(and_, map(F.isnotnull, col_names))


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by copying the projected expression into it, which
    repeats a JSON or regex parse. It does not push a filter below the generator that feeds it.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
