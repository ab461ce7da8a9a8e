"""Skew-aware joins between a large DataFrame and a lookup table with a few rows per key.

Adaptive query execution splits a skewed join partition only when both sides come directly from a
shuffle. The lookup side usually comes from an aggregation, so these joins handle skew explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from ullage.operators.slicing import SliceConfig, get_max_group_rows
from ullage.schema import TANK_COL

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def attach(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    fact_count: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``rows`` on ``keys`` and an optional ``where`` condition.

    Uses a broadcast join if ``facts`` is small enough, and a salted join otherwise.
    Pass ``fact_count`` if it is already known, to avoid a count job.
    """
    if fits_broadcast(facts, fact_count):
        return _join(rows, F.broadcast(facts), keys, how, where)
    return salted_join(rows, facts, keys, how, where=where)


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    salt: Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to spread them across all partitions.

    With n shuffle partitions, at most n keys are salted, which bounds the broadcast list of hot
    keys. Any other key holds under 1/n of the rows, no more than an average partition.

    Detecting hot keys takes an extra pass over ``rows``. To skip it, pass a ``salt`` expression
    that splits every hot key and has the same value for matching rows on both sides.
    """
    if salt is None:
        rows, facts = _salt_hot_keys(rows, facts, keys)
    else:
        rows = rows.withColumn("_salt", salt)
        facts = facts.withColumn("_salt", salt)
    return _join(rows, facts, [*keys, "_salt"], how, where).drop("_salt")


def join_per_tank(
    rows: DataFrame, slicing: SliceConfig, per_tank_df: DataFrame
) -> DataFrame:
    """Left-join per-tank values to rows that have slice keys, keeping them partitioned by slice.

    A lookup table too large to broadcast is replicated per slice, to avoid skew on hot tanks.
    """
    if fits_broadcast(per_tank_df):
        return rows.join(F.broadcast(per_tank_df), TANK_COL, "left")
    per_slice_df = rows.select(slicing.keys).distinct().join(per_tank_df, TANK_COL)
    return rows.join(per_slice_df, slicing.keys, "left")


def prefilter(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    *,
    key_count: int | None = None,
) -> DataFrame:
    """Filter ``rows`` ahead of a shuffle with a broadcast semi join against ``keys_df``.

    Returns ``rows`` unchanged if the distinct keys cannot be broadcast.
    Pass ``key_count`` if it is already known, to avoid a count job.
    """
    distinct_keys_df = keys_df.select(*keys).distinct()
    if fits_broadcast(distinct_keys_df, key_count):
        return rows.join(F.broadcast(distinct_keys_df), list(keys), "semi")
    return rows


def fits_broadcast(facts: DataFrame, num_rows: int | None = None) -> bool:
    """Return whether ``facts`` is within the row limit and has only fixed-width columns."""
    if not all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in facts.schema
    ):
        return False
    return (facts.count() if num_rows is None else num_rows) <= get_max_group_rows(
        facts.sparkSession
    )


def key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join ``keys`` after casting them to their types in ``reference_df``.

    The cast keeps the hash consistent on both sides of a join: an ``int`` and a ``bigint`` with
    the same value compare equal but hash differently.
    """
    key_schema = reference_df.select(*keys).schema
    return F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )


def _salt_hot_keys(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed_key = key_hash(rows, keys)
    hot_keys_df = F.broadcast(
        rows.groupBy(*keys)
        .count()
        .where(F.col("count") > get_max_group_rows(spark))
        .orderBy(F.desc("count"), *keys)
        .limit(num_partitions)
        .select(hashed_key.alias("_key"), F.lit(num_partitions).alias("_salts"))
        .distinct()
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", hashed_key).join(hot_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_df = add_salt(facts, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df, replicated_df


def _join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_fact_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(facts.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
