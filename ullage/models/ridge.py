"""Per-group ridge regression in a single aggregation, so groups can have any number of rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    target: Column,
    penalty: float,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Return one row per group, with a coefficient column named after each feature.

    The coefficients minimise the weighted squared error plus ``penalty`` times their squared L2
    norm. Spark aggregates the normal equations into one row per group and solves them there, which
    suits a small number of features. A positive penalty makes them solvable without pivoting.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")
    names = list(features)
    terms = [*features.values(), target]
    num_features = len(features)
    upper_indices = [
        (i, j)
        for i, j in combinations_with_replacement(range(num_features + 1), 2)
        if i < num_features
    ]

    def entry(i: int, j: int) -> Column:
        return F.col(f"_{i}_{j}")

    def aggregate_entry(i: int, j: int) -> Column:
        product = F.coalesce(F.sum(terms[i] * terms[j] * weight), F.lit(0.0))
        return (product + penalty if i == j else product).alias(f"_{i}_{j}")

    equations = df.groupBy(*keys).agg(
        *(aggregate_entry(i, j) for i, j in upper_indices)
    )
    for pivot in range(num_features - 1):
        equations = equations.withColumns(
            {
                f"_{i}_{j}": entry(i, j)
                - entry(pivot, i) * entry(pivot, j) / entry(pivot, pivot)
                for i, j in upper_indices
                if i > pivot
            }
        )
    for i in reversed(range(num_features)):
        solved_sum = sum(
            entry(i, j) * F.col(names[j]) for j in range(i + 1, num_features)
        )
        equations = equations.withColumn(
            names[i], (entry(i, num_features) - solved_sum) / entry(i, i)
        )
    return equations.select(*keys, *names)


def prediction(features: Mapping[str, Column]) -> Column:
    """Return the fitted value for a row joined to its group's coefficients, or 0 if unmatched."""
    return sum(
        F.coalesce(F.col(name) * value, F.lit(0.0)) for name, value in features.items()
    )
