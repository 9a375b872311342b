"""Source mixing to target weights using entropy balancing (based on Hainmueller, Political Analysis 2012).

Each document gets a sampling *rate*, its expected number of copies. The rates stay as close to 1 as possible in
relative entropy, subject to a token target per source and a cap on each rate:

    minimise sum(r log r - r)   subject to   sum(r * size) = target in each source,   r <= cap

The solution is an exponential tilt, ``r = min(cap, exp(tilt * size))``, with one Lagrange multiplier per source. The
multipliers minimise a convex dual whose gradient is the expected token count minus the target. Newton's method solves
for all sources at once from a histogram of sizes. Long documents are tilted most, as they contribute the most tokens.

The rates are then rounded by Pareto order sampling (Rosén, 1997): the fractional part of a rate sets the odds of an
extra copy. Each source selects extra copies in priority order while they fit its target, plus the one that best fills
the remaining gap. Each document therefore needs only a few per-source values, and texts are not shuffled.
The module uses only Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.columns import text_or_empty, word_count
from wardpulse.operators.ordering import with_running_aggregates, with_row_index
from wardpulse.operators.skew import join_lookup_table, unique_column_name
from wardpulse.settings import require
from wardpulse.storage.scratch import Materializer, materialize, scratch_tables

# Newton's method stops when every source is within this relative error of its target. Rounding absorbs the residual.
TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a source mix.

    Attributes:
        total_share: The size of the mix, as a multiple of the corpus size.
        max_copies: The maximum number of copies of a document, which also caps the upsampling factor of a source.
        seed: The sampling seed.
    """

    total_share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.total_share >= 0 and self.max_copies >= 1,
            "A mix needs a share from 0 and at least one copy",
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("key", _source_key()), "sources"
    )
    weight = F.get(
        F.array(*map(F.lit, cycle)), (F.col("place") % len(cycle)).cast("int")
    )
    return with_row_index(sources, "place", ["key"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Token targets are proportional to ``weights``. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources. Each source ends up within half a document of its target.

    A null source is treated as a regular source, and sources without a positive weight are excluded. A document of
    size 0 is included once, unless its source is excluded. Sampling uses a hash of the nullable id and the text, so
    reruns are deterministic. Exact duplicate rows get the same result and count as one large document during rounding.

    Args:
        docs: Documents with a ``source`` column.
        weights: A DataFrame with ``source`` and ``weight`` columns.
        config: The mix size, copy limit and seed.
        size: A document's token count, with null treated as 0. Defaults to its word count, split on ASCII whitespace.

    Returns:
        ``docs`` with ``size``, ``source_size``, the source's ``target``, ``rate``, ``copies`` and ``taken`` (the
        number of tokens sampled).
    """
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()), 12
    )
    uniform_draw = (doc_hash + 0.5) / 2**52
    with scratch_tables("mix") as store:
        doc_sizes = store(
            docs.select(
                _source_key().alias("key"),
                size.alias("size"),
                uniform_draw.alias("draw"),
            )
        )
        histogram = store(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
        )
        sources = _solve_dual(
            histogram,
            _allocate_targets(histogram, weights, config, store),
            config,
            store,
        )
        sources = sources.join(
            _find_cutoffs(doc_sizes, sources, config, store), "key", "left"
        )
        key_col = unique_column_name("key", docs)
        params_col = unique_column_name("source", docs)
        params_struct = F.struct(
            "weight", "source_size", "target", "tilt", "cutoff", "filler"
        ).alias(params_col)
        sources = materialize(
            sources.select(F.col("key").alias(key_col), params_struct), "mix"
        )

    source_params = F.col(params_col)
    rate = F.col("rate")
    priority = _sampling_priority(uniform_draw, rate)
    has_extra_copy = F.coalesce(
        (priority <= source_params["cutoff"]) | (priority == source_params["filler"]),
        F.lit(False),
    )
    return (
        join_lookup_table(
            docs.withColumn(key_col, _source_key()), sources, [key_col], doc_hash
        )
        .withColumn("size", size)
        .withColumns(
            {
                "source_size": source_params["source_size"],
                "target": source_params["target"],
            }
        )
        .withColumn(
            "rate",
            F.when(
                source_params["weight"] > 0,
                _sampling_rate(source_params["tilt"], config),
            ).otherwise(0.0),
        )
        .withColumn("copies", F.floor(rate).cast("int") + has_extra_copy.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop(key_col, params_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by ``plan_mix``."""
    size = word_count() if size is None else size
    wrapped = docs.select(
        "doc_id", "text", "source", size.alias("size"), F.struct("*").alias("row")
    )
    mix_plan = plan_mix(wrapped, weights, config, F.col("size"))
    return mix_plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _source_key() -> Column:
    """Build a non-null string key that sorts by source, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _sampling_rate(tilt: Column, config: MixConfig) -> Column:
    return F.when(
        F.col("size") > 0,
        F.least(F.exp(tilt * F.col("size")), F.lit(float(config.max_copies))),
    ).otherwise(1.0)


def _sampling_priority(uniform_draw: Column, rate: Column) -> Column:
    """Return the log odds ratio of a uniform draw to the rate's fractional part, or null if the rate is an integer."""
    fraction = rate - F.floor(rate)
    return F.when(
        fraction > 0,
        F.log(uniform_draw)
        - F.log1p(-uniform_draw)
        - F.log(fraction)
        + F.log1p(-fraction),
    )


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig, store: Materializer
) -> DataFrame:
    """Allocate targets by water-filling: raise the tokens per unit of weight until the capped targets fill the mix."""
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = store(
        histogram.groupBy("key")
        .agg(F.sum("tokens").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = size * float(config.max_copies), 0.0
    while True:
        is_below_cap = level * weight < cap
        remaining_budget = (
            F.sum(size) * config.total_share
            - F.sum(F.when(is_below_cap, 0).otherwise(size)) * config.max_copies
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(is_below_cap, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(level * weight, cap))
        level = next_level


def _solve_dual(
    histogram: DataFrame, sources: DataFrame, config: MixConfig, store: Materializer
) -> DataFrame:
    """Solve for each source's ``tilt`` and add it as a column.

    Newton steps use the log of the expected token count, which is nearly linear in the tilt. The cap makes this
    function non-smooth, so a step that leaves the bracketing interval falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    expected_tokens = F.col("delivered")
    # Sizes are at least 1, so the lower bound undershoots the target and the upper bound saturates the cap.
    min_tilt = F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1
    max_tilt = F.lit(math.log(config.max_copies) + 1)
    initial_tilt = (
        F.when(target == 0, -math.inf)
        .when(target >= F.col("source_size") * config.max_copies, max_tilt)
        .otherwise(0.0)
    )
    sources = sources.withColumns(
        {"tilt": initial_tilt, "low": min_tilt, "high": max_tilt}
    )

    tokens = F.col("tokens") * _sampling_rate(tilt, config)
    is_uncapped = tilt * F.col("size") <= math.log(config.max_copies)
    low = F.when(expected_tokens < target, tilt).otherwise(F.col("low"))
    high = F.when(expected_tokens > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.log(F.try_divide(target, expected_tokens)) * F.try_divide(
        expected_tokens, "curvature"
    )
    has_converged = F.abs(expected_tokens - target) <= TOLERANCE * target
    next_tilt = (
        F.when(has_converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_NEWTON_STEPS):
        updated = store(
            join_lookup_table(histogram, sources, ["key"], F.col("size"))
            .groupBy(*sources.columns)
            .agg(
                F.sum(tokens).alias("delivered"),
                F.sum(F.when(is_uncapped, tokens * F.col("size"))).alias("curvature"),
            )
            # Round to single precision to remove summation-order noise, so reruns take the same steps.
            .withColumns(
                {
                    "tilt": next_tilt.cast("float").cast("double"),
                    "low": low,
                    "high": high,
                    "solved": has_converged,
                }
            )
        )
        sources = updated.select(*sources.columns)
        if updated.filter("NOT solved").isEmpty():
            return sources
    raise ArithmeticError(f"The rates did not converge in {MAX_NEWTON_STEPS} steps")


def _find_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig, store: Materializer
) -> DataFrame:
    """Return, per source, the last priority whose extra copy fits the target and a later one that best fills the gap."""
    rate = _sampling_rate(F.col("tilt"), config)
    size = F.col("size")
    priority = F.col("place")
    gap = F.col("gap")
    docs_with_tilt = join_lookup_table(
        doc_sizes, sources.select("key", "target", "tilt"), ["key"], F.col("draw")
    )
    deficits = store(
        docs_with_tilt.groupBy("key").agg(
            (F.first("target") - F.sum(F.floor(rate) * size)).alias("lacking")
        )
    )
    candidates = docs_with_tilt.groupBy(
        "key", _sampling_priority(F.col("draw"), rate).alias("place")
    ).agg(F.sum(size).alias("size"))
    ranked = store(
        with_running_aggregates(
            store(candidates.filter(priority.isNotNull())),
            ["place"],
            "key",
            sums={"ahead": size},
        )
    )

    fits_target = F.col("ahead") + size <= F.col("lacking")
    remaining_tokens = F.first("lacking") - F.sum(
        F.when(fits_target, size).otherwise(0)
    )
    cutoff = F.max(F.when(fits_target, priority).otherwise(-math.inf)).alias("cutoff")
    cutoffs = store(
        join_lookup_table(ranked, deficits, ["key"], priority)
        .groupBy("key")
        .agg(cutoff, remaining_tokens.alias("gap"))
    )
    fill_error = F.when(
        (priority > F.col("cutoff")) & (size < 2 * gap),
        F.struct(F.abs(size - gap), priority),
    )
    return (
        join_lookup_table(ranked, cutoffs, ["key"], priority)
        .groupBy("key", "cutoff")
        .agg(F.min(fill_error)["place"].alias("filler"))
    )
