"""Mix sources to target weights, using full epochs first and a weighted sample for the rest of each budget.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed key divided by
its quality weight, and each source's documents are selected in key order until its word budget is reached.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    alias_unused_columns,
    valid_utf8_text,
)
from farehouse.llm.skew import attach, null_safe_join, running_total
from farehouse.sources.literals import create_literal_df
from farehouse.sources.scratch import Materializer, materialize, temporary_tables

# Null, NaN and lower quality weights are clamped to this, so those documents rank last but can still be sampled.
MIN_QUALITY = 1e-9


def prose_quality(text: Column) -> Column:
    """Return a weight from 0 to 1 that falls steeply with the fraction of non-letter, non-whitespace characters."""
    n_other_chars = F.regexp_count(text, F.lit(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"))
    return F.pow(1 - F.try_divide(n_other_chars, F.length(text)), 4)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` maps sources to weights; unlisted sources get weight 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. The total budget is `volume` times the corpus word count.
    Each source is capped at `max_epochs` times its own word count, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs at least one weight, and no negative number."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size` (words), `source_size`, `target`, `taken` (words), `copies` and `source`.

    Documents are never split, so a source can miss its target by up to half the document at the sampling cutoff.
    Null is treated as its own source, and a null text has size 0. Sampling keys depend only on the seed, id and
    text, so results are deterministic and duplicate rows are selected or skipped together.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    keyed = materialize(
        _with_sampling_keys(docs, config).select("doc_id", "origin", "size", "key"),
        "mix-keys",
    )
    return _with_copy_counts(keyed, _compute_source_budgets(keyed, config)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin AS source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count, preserving all columns."""
    keyed = _with_sampling_keys(docs, config)
    with temporary_tables(docs.sparkSession, "mix-keys") as store:
        budgets = _compute_source_budgets(
            store(keyed.select("origin", "size", "key")), config
        )
    replicated = _with_copy_counts(keyed, budgets).select(
        "*", F.expr("explode(array_repeat(0, int(copies)))")
    )
    return replicated.select(*keyed.columns[: len(docs.columns)]).toDF(*docs.columns)


def _with_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Append `origin` (the source as a string), `size` (the word count) and the sampling `key`."""
    text = valid_utf8_text()
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("long"), text), 12
    )
    quality = F.greatest(
        F.nanvl(config.quality(text).cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    return alias_unused_columns(docs, "doc_id", "text", "source").select(
        "*",
        F.col("source").cast("string").alias("origin"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        (-F.log((hash_bits + 0.5) / 2**52) / quality).alias("key"),
    )


def _with_copy_counts(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    with_budgets = attach(keyed, budgets, ["origin"], weight="n_docs", spread=["key"])
    return with_budgets.withColumn(
        "copies", F.expr("epochs + if(key <= last_key, 1, 0)")
    )


def _compute_source_budgets(keyed: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, full `epochs` and sampling cutoff (`last_key`) for the remaining budget."""
    with temporary_tables(keyed.sparkSession, "mix") as store:
        sources = store(
            keyed.groupBy("origin").agg(
                *aliased_exprs(n_docs="count(*)", source_size="sum(size)")
            )
        )
        weighted = store(_with_weights(sources, config.weights, store))
        with_target = weighted.select(
            *sources.columns, _target_word_count(weighted, config).alias("target")
        )
        targets = store(
            with_target.withColumn(
                "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
            )
        )

        key_sizes = keyed.groupBy("origin", "key").agg(*aliased_exprs(size="sum(size)"))
        cumulative_sizes = running_total(key_sizes, ["origin"], ["key"], "size", store)
        within_budget = attach(
            cumulative_sizes, targets, ["origin"], weight="n_docs", spread=["key"]
        ).where("before + size / 2 < target - epochs * source_size")
        cutoff_keys = within_budget.groupBy("origin").agg(
            *aliased_exprs(last_key="max(key)")
        )
        return materialize(
            null_safe_join(targets, cutoff_keys, ["origin"], "left"), "mix-budgets"
        )


def _with_weights(
    sources: DataFrame, weights: Mapping | Sequence, store: Materializer
) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = create_literal_df(
            sources.sparkSession,
            weights.items(),
            StructType.fromDDL("origin string, weight double"),
        )
        return null_safe_join(sources, lookup, ["origin"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = running_total(
        sources.withColumn("unnamed", F.isnull("origin")),
        [],
        ["unnamed", "origin"],
        "1",
        store,
    )
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[F.col("before") % len(weights)],
    )


def _target_word_count(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the word budget by weight, redistributing the excess from capped sources until convergence."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * config.max_epochs
    allocation, n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum(size) * float(config.volume)
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight:
            return F.least(allocation, cap.cast("double"))
        allocation = weight * totals.words / totals.weight
        n_capped = totals.n_full
