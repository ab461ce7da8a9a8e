"""Join a table of ids or hashes to full-text rows while shuffling as little text as possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.llm.bloom import SATURATION_COUNT, build_bloom_filter
from ullage.operators.joins import attach, fits_broadcast, key_hash, salted_join


def join_to_texts(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    fact_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` with ``facts`` on ``keys`` as a ``left``, ``inner``, ``semi`` or ``anti`` join.

    If ``facts`` is small enough, it is broadcast. Otherwise, only rows that pass a Bloom filter of
    its join keys are shuffled, so dropping a million documents does not shuffle the rest of the
    corpus. If ``facts`` would saturate the filter, it is joined to all rows. Every strategy returns
    the same result.
    """
    num_facts = facts.count() if fact_count is None else fact_count
    if fits_broadcast(facts, num_facts) or num_facts > SATURATION_COUNT:
        return attach(rows, facts, keys, how, fact_count=num_facts)

    join_key_hash = key_hash(facts, keys)
    may_match = build_bloom_filter(facts.select(join_key_hash), num_facts).passes(
        join_key_hash
    )
    joined = salted_join(rows.where(may_match), facts, keys, how)
    if how in ("inner", "semi"):
        return joined
    null_cols = [F.lit(None)] * (len(joined.columns) - len(rows.columns))
    return joined.union(rows.where(~may_match).select("*", *null_cols))
