"""Group aggregates and running totals for data that may be heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Aggregate = Callable[[Column | str], Column]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Aggregate, Column | str]
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but salted to handle skew.

    Each aggregation is a ``(function, input)`` pair. The function runs per salt and then across
    salts, so it must merge its own partial results, like ``F.sum`` or ``F.min``. Keys must not be
    null.
    """
    salt = F.pmod(
        F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession) // 2 + 1)
    )
    salted = rows.withColumn("_salt", salt)
    salted_keys = [*keys, "_salt"]
    window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(salted_keys)
        .agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: aggregate(name).over(window)
                for name, (aggregate, _) in aggregations.items()
            }
        )
    )
    return salted.join(group_totals, salted_keys).drop("_salt")


def exclusive_running_sum(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value`` over the preceding rows of each group. Use only for small groups."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(window))
