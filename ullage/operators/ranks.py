"""Exact percentiles per key without sorting a key's values in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.columns import all_not_null, row_count, sums
from ullage.operators.joins import attach
from ullage.operators.slicing import ColumnAggregates, build_agg_columns
from ullage.sources.workspace import cached, materialize

_UNITS_PER_BAND = 4096


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, int],
    aggs: ColumnAggregates | None = None,
) -> DataFrame:
    """Compute each named percentile per key: the value at ascending rank ``ceil(n * percent / 100)``.

    The first scan builds histograms that narrow each rank to a coarse bin (``band``), then to an
    integer bin (``unit``). It also computes any additional aggregates in ``aggs``. The second
    scan keeps only the values in those integer bins and sorts the distinct ones.
    """
    aggs, key_window = aggs or {}, Window.partitionBy(key)
    df = df.withColumn("unit", F.floor(value_col)).where(all_not_null(key, "unit"))
    band = F.floor(F.col("unit") / _UNITS_PER_BAND).alias("band")
    target_ranks = [
        F.struct(
            F.lit(name).alias("name"),
            F.expr(f"(n * {percent} + 99) div 100").alias("place"),
        )
        for name, percent in percentiles.items()
    ]
    with cached(
        df.groupBy(key, band, "unit").agg(row_count("count"), *build_agg_columns(aggs))
    ) as histogram_df:
        bands_df = (
            histogram_df.groupBy(key, "band")
            .agg(*sums("count"), *build_agg_columns(aggs))
            .withColumns(
                {
                    name: agg_func(name).over(key_window)
                    for name, agg_func in aggs.items()
                }
            )
            .withColumn("n", F.sum("count").over(key_window))
            .select("*", F.inline(F.array(*target_ranks)))
        )
        candidate_bins_df = histogram_df.drop(*aggs).join(
            _locate(bands_df, key, "band"), [key, "band"]
        )
        target_bins_df = materialize(
            _locate(candidate_bins_df, key, "unit"), "percentile-units"
        )

    filtered_df = attach(df, target_bins_df.select(key, "unit"), [key, "unit"], "semi")
    value_counts_df = filtered_df.groupBy(key, "unit", value_col).count()
    percentiles_df = _locate(
        value_counts_df.join(target_bins_df, [key, "unit"]), key, value_col
    )
    return percentiles_df.groupBy(key, *aggs).agg(
        *(
            F.max(F.when(F.col("name") == name, F.col(value_col))).alias(name)
            for name in percentiles
        )
    )


def _locate(histogram_df: DataFrame, key: str, bin_col: str) -> DataFrame:
    """Find the bin containing each target rank (``place``) and make the rank relative to that bin."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "name").orderBy(bin_col)
    )
    return (
        histogram_df.withColumn(
            "place", F.col("place") - cumulative_count + F.col("count")
        )
        .where(F.col("place").between(1, F.col("count")))
        .drop("count")
    )
