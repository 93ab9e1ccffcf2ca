"""Mix sources to target weights using weighted sampling without replacement up to token budgets.

Implemented entirely in Spark SQL. Each source first contributes as many full epochs as fit in its
target. The remainder is sampled as in Efraimidis and Spirakis, "Weighted Random Sampling with a
Reservoir" (2006): each document gets an exponential key divided by its quality weight, and
documents are selected in key order until the prefix sum of their sizes reaches the budget.

To avoid sorting a whole source in one task, its n keys are bucketed into about sqrt(n) blocks. The
prefix sum is computed across the blocks, and then within the block that exhausts the budget.
No single task processes all sources either, so each website can be a separate source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name
from weirline.llm.skew import join_lookup, uniform
from weirline.operators.joins import null_safe_join
from weirline.storage import materialize

# Above this many sources, use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_SOURCES = 100_000

_QUALITY_RANGE = (1e-9, 1e9)
# A width of this value / sqrt(n) in log-key space gives about as many blocks as rows per block.
_BLOCK_WIDTH = 5.0


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: str | Column,
    quality: str | Column | None = None,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    source: str = "source",
    identity: Sequence[str | Column] = ("doc_id",),
    seed: int = 0,
    broadcast_sources: int = MAX_BROADCAST_SOURCES,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, its ``source_size`` and ``target``.

    ``weights`` contains (source, weight) rows. The total budget, ``total_share`` times the sum of
    all sizes, is split between sources by weight. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources. Each source's sampled
    size is within half a document of its target.

    Null is treated as a regular source, and sources without a positive weight get no copies. A
    null or negative size counts as 0. Documents with null, NaN or non-positive quality are sampled
    last. Sampling keys are deterministic given ``identity`` and ``seed``; rows with equal keys are
    selected together. Existing columns with the three output names are overwritten, and empty
    input produces empty output.
    """
    doc_size = F.greatest(column(size).cast("long"), F.lit(0))
    sampling_key = _sampling_key(
        F.lit(1.0) if quality is None else column(quality), identity, seed
    )
    keyed_docs = docs.select(column(source), doc_size, sampling_key).toDF(
        "source", "size", "key"
    )
    keyed_docs = materialize(keyed_docs, "mix-keys")
    targets = _compute_targets(keyed_docs, weights, total_share, max_epochs)
    cutoffs = null_safe_join(
        targets,
        _find_cutoff_keys(keyed_docs, targets, broadcast_sources),
        ["source"],
        "left",
    )

    struct_name = unique_column_name("_source", docs)
    source_plan = F.col(struct_name)
    cutoffs = materialize(cutoffs, "mix-cuts")
    cutoffs = cutoffs.select(
        F.col("source").alias(source), F.struct("*").alias(struct_name)
    )
    is_sampled = F.coalesce(sampling_key <= source_plan["last_key"], F.lit(False))
    output_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": source_plan["epochs"] + is_sampled.cast("long"),
    }
    joined = join_lookup(
        docs, cutoffs, [source], uniform(seed, *identity), broadcast_sources
    )
    return joined.withColumns(output_columns).drop(struct_name)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``epoch``."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return mix_plan.withColumn("epoch", F.explode(epochs))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    order = F.asc_nulls_last("source")
    sources = (
        docs.select(column(source).alias("source")).distinct().repartitionByRange(order)
    )
    sources = materialize(
        sources.withColumn("range", F.spark_partition_id()), "source-ranges"
    )
    # This global window sees one row per shuffle partition, regardless of the number of sources.
    offset = _exclusive_running_sum(F.col("count"), Window.orderBy("range")).alias(
        "start"
    )
    partition_offsets = F.broadcast(
        sources.groupBy("range").count().select("range", offset)
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = F.get(F.lit(list(cycle)), (rank % len(cycle)).cast("int"))
    return sources.join(partition_offsets, "range").select(
        "source", weight.alias("weight")
    )


def _sampling_key(
    quality: Column, identity: Sequence[str | Column], seed: int
) -> Column:
    lower, upper = map(F.lit, _QUALITY_RANGE)
    weight = F.least(F.greatest(F.nanvl(quality.cast("double"), lower), lower), upper)
    return -F.log(uniform(seed, *identity)) / weight


def _compute_targets(
    keyed_docs: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining ``budget``."""
    weights = weights.toDF("source", "weight").filter(
        "weight > 0 AND NOT isnan(weight)"
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    weight = F.col("weight")
    size = F.col("source_size")
    sources = null_safe_join(sizes, weights, ["source"], "left").fillna(0.0, "weight")
    sources = sources.withColumn(
        "cap", F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    )
    sources = materialize(sources, "mix-sources")

    sources = sources.withColumn(
        "target",
        F.least("cap", _compute_tokens_per_weight(sources, total_share) * weight),
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return sources.withColumns(
        {"epochs": epochs, "budget": F.col("target") - epochs * size}
    )


def _compute_tokens_per_weight(sources: DataFrame, total_share: float) -> float:
    """Return the tokens allocated per unit of weight to sources that are below their ``cap``.

    Uses water-filling: each pass redistributes the excess from capped sources until no more reach
    their cap. This is Newton's method on a concave function, so it converges in a few passes even
    with millions of sources.
    """
    tokens_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("cap") > tokens_per_weight * F.col("weight")
        capped_tokens = F.sum(F.when(is_uncapped, 0.0).otherwise(F.col("cap")))
        uncapped_weight = F.sum(F.when(is_uncapped, F.col("weight")))
        estimate_expr = (
            F.sum("source_size") * float(total_share) - capped_tokens
        ) / uncapped_weight
        n_uncapped, estimate = sources.agg(
            F.count_if(is_uncapped), estimate_expr
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return tokens_per_weight
        tokens_per_weight = max(tokens_per_weight, estimate)
        prev_n_uncapped = n_uncapped


def _find_cutoff_keys(
    keyed_docs: DataFrame, targets: DataFrame, broadcast_sources: int
) -> DataFrame:
    """Find the largest key per source whose document fits at least halfway within the budget."""
    source_window = Window.partitionBy("source")
    key = F.col("key")
    candidates = join_lookup(
        keyed_docs, targets, ["source"], key, broadcast_sources
    ).filter("budget > 0")
    candidates = candidates.withColumn(
        "block", F.floor(F.log(key) * F.sqrt("n") / _BLOCK_WIDTH)
    )

    blocks = candidates.groupBy("source", "block", "budget").agg(
        F.sum("size").alias("size")
    )
    remaining_budget = F.col("budget") - _exclusive_running_sum(
        F.col("size"), source_window.orderBy("block")
    )
    cutoff_blocks = blocks.withColumn("left", remaining_budget).filter(
        "left > 0 AND left <= size"
    )
    cutoff_blocks = materialize(
        cutoff_blocks.select("source", "block", "left"), "mix-last-blocks"
    )

    keys = join_lookup(
        candidates, cutoff_blocks, ["source", "block"], key, broadcast_sources
    )
    keys = keys.filter("left > 0").groupBy("source", "left", "key")
    keys = keys.agg(F.sum("size").alias("size"))
    midpoint = (
        _exclusive_running_sum(F.col("size"), source_window.orderBy("key"))
        + F.col("size") / 2
    )
    keys = keys.withColumn("taken", F.when(midpoint <= F.col("left"), F.col("key")))
    key_before_block = F.min("key") * (1 - 2**-52)
    last_key = F.coalesce(F.max("taken"), key_before_block)
    return keys.groupBy("source").agg(last_key.alias("last_key"))


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
