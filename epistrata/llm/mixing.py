"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish time is
(cumulative tokens in its queue, including its own) / (its source's target). The mix merges all queues by finish time
and stops at the token budget, so the target proportions hold throughout the mix as well as overall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.llm.frames import ROW, join_annotations, row_key, split_words
from epistrata.operators.keys import join_null_safe
from epistrata.sources.scratch import materialize, materialized


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Annotate ``docs`` (doc_id, text, source) with their positions in a mix of at most ``budget`` tokens.

    ``weights`` has one row (source, weight) per source. ``size`` is a document's token count and defaults to its word
    count. ``budget`` defaults to the total token count and is split between sources by weight. Each source is capped
    at ``max_epochs`` times its size, and the excess is redistributed to the others.

    Adds or replaces the columns size, source_size, target (the source's token target), positions (the token offset of
    each occurrence of the document in the mix) and taken (size times occurrences). Documents are never truncated, so
    a source can miss its target by about one document.

    A null source is treated like any other. Sources without a positive weight, and null or empty texts, are never
    sampled. Ids may be null or duplicated; rows with the same id, text and source all count and are sampled together.
    Ties are broken by hashing the rows with ``seed``, so results are deterministic. Empty input gives an empty result.
    """
    size = F.size(split_words("text")) if size is None else size
    return join_annotations(
        docs, _plan(docs, weights, size, budget, max_epochs, seed), "source"
    )


def explode_mix(mix: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` to one row per document occurrence. Sort by ``position`` for mix order."""
    return mix.withColumn("position", F.explode("positions")).drop("positions")


@materialized
def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = running_total(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    cycle_index = F.pmod(F.col("rank") - 1, F.lit(len(cycle))).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_column: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, ordered globally by ``order_by``.

    Rows are range-partitioned and summed within each partition. Only the partition totals go through a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("range").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("before"),
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = partitioned.join(F.broadcast(offsets), "range").withColumn(
        output_column, F.col("before") + F.sum(value).over(window)
    )
    return summed.drop("range", "before")


@materialized
def _plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: int | None,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    doc_sizes = docs.select(
        row_key("source"),
        "source",
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    unique_docs = doc_sizes.groupBy(ROW, "source").agg(
        F.max("size").alias("size"), F.sum("size").alias("tokens")
    )
    unique_docs = materialize(unique_docs, "sizes")
    sources = unique_docs.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    sources = join_null_safe(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    unique_docs = join_null_safe(
        unique_docs, _with_token_targets(sources, budget, max_epochs), ["source"]
    )

    queued = materialize(_with_finish_times(unique_docs, max_epochs, seed), "queued")
    sampled = running_total(
        queued, ["finish", "shuffle", ROW], F.col("tokens"), "end"
    ).filter(F.col("end") <= budget)
    doc_positions = sampled.groupBy(ROW).agg(
        F.sort_array(F.collect_list(F.col("end") - F.col("tokens"))).alias("positions")
    )
    positions = F.coalesce("positions", F.array())
    sampled_tokens = F.col("size") * F.size(positions)
    return unique_docs.join(doc_positions, ROW, "left").select(
        ROW,
        "size",
        "source_size",
        "target",
        sampled_tokens.alias("taken"),
        positions.alias("positions"),
    )


def _with_token_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute per-source token targets by water-filling, redistributing the budget that capped sources cannot use."""
    max_tokens = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= max_tokens)
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_tokens)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_tokens_per_weight = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * tokens_per_weight, max_tokens).alias("target"),
            )
        tokens_per_weight = next_tokens_per_weight


def _with_finish_times(unique_docs: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute the virtual finish time of each document in each epoch.

    The queues are concatenated in one global order, so that a large source is spread over many range partitions.
    """
    num_epochs = F.least(
        F.floor(F.col("target") / F.col("source_size")) + 1, F.lit(max_epochs)
    )
    doc_epochs = unique_docs.filter("tokens > 0 AND target > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), num_epochs))
    )
    shuffle_key = F.xxhash64(F.lit(seed), "epoch", ROW).alias("shuffle")
    doc_epochs = doc_epochs.select(
        ROW, "source", "tokens", "target", "epoch", shuffle_key
    )
    cumulative = running_total(
        doc_epochs, ["source", "epoch", "shuffle", ROW], F.col("tokens"), "end"
    )
    queue_offsets = cumulative.groupBy("source").agg(
        F.min(F.col("end") - F.col("tokens")).alias("start")
    )
    finish_time = (F.col("end") - F.col("start")) / F.col("target")
    queued = join_null_safe(
        cumulative, materialize(queue_offsets, "queue-starts"), ["source"]
    )
    return queued.select(ROW, "tokens", "shuffle", finish_time.alias("finish"))
