"""Temperature mixing: upweight small sources and sample documents according to those weights.

A source's weight is its share of the tokens raised to an exponent and normalised. An exponent of 1
gives the natural mix and 0 the uniform mix; bisection finds the exponent that meets a target.
Each source is then split into blocks, which are reordered in every epoch (one pass over the source)
until its token budget is exhausted. No document is sampled twice before all are sampled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import (
    PASSTHROUGH,
    DOC_ID,
    TEXT,
    pack_passthrough,
    unpack_passthrough,
)
from ullage.llm.groups import exclusive_running_sum
from ullage.llm.texts import apply_text_udf, utf8, words
from ullage.operators.joins import attach
from ullage.sources.workspace import materialize, scratch

BLOCK_TOKENS = 2**16

# A single task sorts each source's blocks, so cap their number and use larger blocks beyond that.
MAX_BLOCKS = 2**22

DRAW_COLUMNS = ("tokens", "weight", "epoch", "block", "token_offset", "progress")

_DRAW_SORT_KEYS = ("block", "draw", "tokens")


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and sampling limits for the mix.

    ``entropy`` is the target entropy of the weights in nats. If it is unset, the target closes the
    fraction ``evenness`` of the gap between the natural and the uniform entropy. Either target is
    subject to no source being read more than ``max_repeats`` times. ``budget`` is in tokens and
    defaults to the size of the corpus.
    """

    evenness: float = 0.9
    entropy: float | None = None
    max_repeats: float = 2.0
    budget: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class Temperature:
    """A source with ``t`` tokens gets the fraction ``t ** exponent / normaliser`` of ``budget``."""

    exponent: float
    normaliser: float
    budget: float


def solve_temperature(
    tokens: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> Temperature:
    """Solve for the exponent, given ``source_counts[i]`` sources with ``tokens[i]`` tokens each.

    Finds the largest exponent that reaches the target entropy, then increases it as needed to meet
    the repetition limit. The budget is capped at what the natural mix can supply within that limit.
    """
    if not len(tokens):
        return Temperature(1.0, 1.0, 0.0)
    tokens = tokens.astype(float)
    total = source_counts @ tokens
    budget = min(
        total if target.budget is None else target.budget, target.max_repeats * total
    )

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log(weights(exponent)))

    entropy_gap = np.log(source_counts.sum()) - entropy(1)
    target_entropy = (
        entropy(1) + target.evenness * entropy_gap
        if target.entropy is None
        else target.entropy
    )
    exponent = max(
        _find_min_exponent(lambda x: entropy(x) <= target_entropy),
        _find_min_exponent(
            lambda x: np.max(budget * weights(x) / tokens) <= target.max_repeats
        ),
    )
    return Temperature(exponent, float(source_counts @ tokens**exponent), float(budget))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Sample documents from each ``source``, returning one row per draw.

    ``tokens`` is the document length and defaults to the word count of the full ``text``. Each draw
    has its source's ``weight``, its ``epoch`` and ``block``, and its starting ``token_offset`` in
    the source's stream. ``progress`` is that offset as a fraction of the source's budget, so
    sorting by it interleaves the sources by weight. No source exceeds its budget or falls short by
    a full document. The result depends on the ids and the seed, not on row order.

    A null source is treated as a regular source. Documents with no tokens are never sampled;
    duplicate rows and rows with null ids count as separate documents. The columns in ``keep``
    (default: all) are passed through unless their names collide with the output columns.
    """
    sampling_cols = _sampling_columns(target, tokens)
    with scratch(docs.sparkSession, "mixing") as workspace:
        plan, schedule = _build_sampling_plan(
            workspace.table(docs.select(sampling_cols), "lengths"), target
        )
    blocked_docs = _assign_blocks(
        docs.select(pack_passthrough(docs, keep), *sampling_cols), plan
    )
    draws = _with_token_offsets(blocked_docs, schedule).where("fits")
    return unpack_passthrough(
        draws.withColumn("progress", F.expr("token_offset / budget")), DRAW_COLUMNS
    )


def resample_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return the same sample as :func:`mix_sources`, with exactly the columns of ``docs``.

    Rows are replicated within their partitions, without a shuffle: a row's draw count is derived by
    comparing its sort key with that of its source's last draw. A block is sorted only if the budget
    runs out partway through a row's duplicates, to determine how many of them fit.
    """
    sampling_cols = _sampling_columns(target, tokens)
    with scratch(docs.sparkSession, "mixing") as workspace:
        lengths = workspace.table(docs.select(sampling_cols), "lengths")
        plan, schedule = _build_sampling_plan(lengths, target)
        last_draws = _find_last_draws(
            _with_token_offsets(_assign_blocks(lengths, plan), schedule)
        )
        plan = materialize(plan.join(last_draws, "source_key"), "mix-ends")
    blocked_docs = _assign_blocks(
        docs.select(pack_passthrough(docs, None), *sampling_cols), plan
    )

    def sort_key(prefix: str) -> Column:
        block_order = _block_sort_key(target.seed, "last_epoch", f"{prefix}block")
        return F.array(block_order, *(prefix + name for name in _DRAW_SORT_KEYS))

    needs_sort = F.col("amid_repeats") & (F.col("block") == F.col("last_block"))
    draw_count = F.col("last_epoch") + (sort_key("") <= sort_key("last_")).cast("int")
    repeats = F.array_repeat(
        F.lit(0), F.when(~needs_sort & (F.col("tokens") > 0), draw_count)
    )
    draws = blocked_docs.select(PASSTHROUGH, F.explode(repeats)).select(PASSTHROUGH)
    if not plan.where("amid_repeats").isEmpty():
        boundary_draws = _with_token_offsets(
            blocked_docs.where(needs_sort), schedule
        ).where("fits")
        draws = draws.union(boundary_draws.select(PASSTHROUGH))
    return unpack_passthrough(draws, [])


def _sampling_columns(target: MixTarget, tokens: Column | None) -> list[Column]:
    length = _word_count() if tokens is None else tokens
    return [
        F.xxhash64("source").alias("source_key"),
        F.xxhash64(F.lit(target.seed), F.coalesce(DOC_ID, F.xxhash64(TEXT))).alias(
            "draw"
        ),
        F.greatest(length.cast("long"), F.lit(0)).alias("tokens"),
    ]


def _build_sampling_plan(
    lengths: DataFrame, target: MixTarget
) -> tuple[DataFrame, DataFrame]:
    """Materialize the per-source sampling plan and the block schedule."""
    plan = materialize(_plan_sources(lengths, target), "mix-plan")
    return plan, materialize(
        _build_block_schedule(_assign_blocks(lengths, plan), target.seed),
        "mix-schedule",
    )


def _with_token_offsets(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add each row's ``token_offset`` per scheduled epoch, and whether it ``fits`` the budget."""
    offset_in_block = exclusive_running_sum(
        "tokens", ["source_key", "block"], ["draw", "tokens"]
    )
    return (
        df.withColumn("in_block", offset_in_block)
        .join(schedule, ["source_key", "block"])
        .withColumn("token_offset", F.col("block_offset") + F.col("in_block"))
        .withColumn("fits", F.expr("tokens > 0 AND token_offset + tokens <= budget"))
    )


def _find_last_draws(draws: DataFrame) -> DataFrame:
    """Find the epoch and sort keys of each source's last draw, flagging unsampled duplicates."""
    key_cols = ["epoch", *_DRAW_SORT_KEYS]
    last_draw = F.struct(
        *(F.col(name).alias(f"last_{name}") for name in key_cols), "amid_repeats"
    )
    return (
        draws.groupBy("source_key", *key_cols)
        .agg(
            F.max(F.when(F.col("fits"), F.col("token_offset"))).alias("token_offset"),
            (~F.every("fits")).alias("amid_repeats"),
        )
        .where(F.isnotnull("token_offset"))
        .groupBy("source_key")
        .agg(F.max_by(last_draw, "token_offset").alias("last"))
        .select("source_key", "last.*")
    )


def _block_sort_key(seed: int, epoch_col: str, block_col: str) -> Column:
    """Return the hash used to order a source's blocks within an epoch."""
    return F.xxhash64(F.lit(seed), "source_key", epoch_col, block_col)


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] satisfying ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _word_count() -> Column:
    def count_words(texts: pa.Array) -> dict:
        return {"words": np.diff(words(utf8(texts)).bounds())}

    return apply_text_udf(count_words, "words bigint")["words"]


def _plan_sources(lengths: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's token count, weight, budget and number of blocks.

    Only distinct source sizes are collected to the driver. This stays small because ``n`` distinct
    sizes require at least ``n * n / 2`` tokens.
    """
    source_tokens = F.col("source_tokens")
    sources = lengths.groupBy("source_key").agg(F.sum("tokens").alias("source_tokens"))
    sources = sources.where(source_tokens > 0)
    size_counts = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    temperature = solve_temperature(
        *(column.to_numpy() for column in size_counts.columns), target
    )
    weight = F.pow(source_tokens, temperature.exponent) / temperature.normaliser
    max_budget = F.floor(source_tokens * target.max_repeats)
    return sources.select(
        "*",
        weight.alias("weight"),
        F.least(F.round(weight * temperature.budget).cast("long"), max_budget).alias(
            "budget"
        ),
        F.least(F.ceil(source_tokens / BLOCK_TOKENS), F.lit(MAX_BLOCKS)).alias(
            "blocks"
        ),
    )


def _assign_blocks(df: DataFrame, plan: DataFrame) -> DataFrame:
    return attach(df, plan, ["source_key"], "inner").withColumn(
        "block", F.pmod("draw", "blocks")
    )


def _build_block_schedule(df: DataFrame, seed: int) -> DataFrame:
    """Compute each block's start offset per epoch, keeping those that start within the budget."""
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    )
    block_order = _block_sort_key(seed, "epoch", "block")
    offset_in_epoch = exclusive_running_sum(
        "tokens", ["source_key", "epoch"], [block_order, "block"]
    )
    return (
        df.groupBy("source_key", "source_tokens", "budget", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "block_offset", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
        )
        .where("block_offset < budget")
        .select("source_key", "block", "epoch", "block_offset")
    )
