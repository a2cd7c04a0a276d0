"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

If a source must supply 2.4 times its word count, every document gets two guaranteed copies. The remaining 0.4 is a
sample with a fixed size in words: documents are ranked by the ratio of random odds to their inclusion odds and
selected in that order until the sample size is reached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from profilemill.llm.corpus import left_join_replacing_columns, with_struct_fields
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize, shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_PROBABILITY = 1 - 1e-12


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in ``text`` (0 for null text)."""
    return docs.withColumn(
        "size", coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    order = col("source").asc_nulls_last()
    partitioned_df = (
        docs.select("source")
        .distinct()
        .repartitionByRange(shuffle_partitions(docs.sparkSession), order)
    )
    sources_df = materialize(partitioned_df.withColumn("part", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        sources_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    position = (
        col("before") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = lit([float(weight) for weight in cycle])[
        (position % len(cycle)).cast("int")
    ]
    return sources_df.join(offsets_df, "part").select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    tilt: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to a DataFrame with ``doc_id``, ``source`` and ``size`` columns.

    ``budget`` times the total size is allocated across sources in proportion to the ``weight`` of each ``source`` in
    ``weights``. Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed to the
    other sources. The probability of sampling one extra copy scales with ``size ** tilt``. Each source's selected
    word count is within half a document of its target, and results are deterministic for a given ``seed``.

    A null source is treated as its own source, and sources without a positive weight get no copies. Rows with a null
    or zero size get only the guaranteed copies. Rows with the same ID, source and size are sampled together.
    Documents are never split, regardless of length. Empty input returns an empty DataFrame, and existing columns
    with the output names are overwritten.
    """
    source_key = struct("source")
    size = coalesce(col("size").cast("long"), lit(0))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "source", size), 12) + 0.5
    ) / 2**52
    sampling_unit = struct(
        source_key.alias("key"), size.alias("size"), uniform.alias("uniform")
    )

    with Scratch(docs.sparkSession) as scratch:
        units_df = scratch.keep(
            docs.select(sampling_unit.alias("unit")).select("unit.*")
        )
        size_counts_df = scratch.keep(
            units_df.groupBy("key", "size").agg(count("*").alias("docs"))
        )
        sources_df = size_counts_df.groupBy("key").agg(
            F.sum(col("size") * col("docs")).alias("source_size"),
            F.sum("docs").alias("docs"),
        )
        source_weights_df = weights.groupBy(source_key.alias("key")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        targets_df = _allocate_source_targets(
            scratch.keep(sources_df.join(source_weights_df, "key", "left")),
            budget,
            max_repeats,
        )
        params_df = scratch.keep(
            _compute_sampling_params(targets_df, size_counts_df, tilt)
        )
        plan_df = params_df.join(
            _compute_rank_cutoffs(units_df, params_df, tilt, scratch), "key", "left"
        )
        plan_df = materialize(
            plan_df.select(
                "key",
                struct("source_size", "target", "whole", "scale", "last").alias(
                    "copies"
                ),
            )
        )

    joined_df = left_join_replacing_columns(docs, source_key, plan_df)
    params = col("copies")
    is_sampled = (size > 0) & (
        _log_rank(uniform, size, params["scale"], tilt) <= params["last"]
    )
    copies = params["whole"] + when(is_sampled, 1).otherwise(0)
    fields = [
        params["source_size"].alias("source_size"),
        params["target"].alias("target"),
        copies.alias("copies"),
    ]
    return with_struct_fields(joined_df, struct(*fields))


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return mixed_df.withColumn(
        "copies", explode(array_repeat(col("copies"), col("copies").cast("int")))
    )


def _allocate_source_targets(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until the budget is met or all sources are capped."""
    weight = when((col("weight") > 0) & ~isnan("weight"), col("weight")).otherwise(0.0)
    cap = (col("source_size") * max_repeats).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources_df.withColumn("target", least(cap, weight * level))
        level = next_level


def _compute_sampling_params(
    targets_df: DataFrame, size_counts_df: DataFrame, tilt: float
) -> DataFrame:
    """Compute each source's guaranteed copies (``whole``), remaining words (``rest``) and probability ``scale``.

    The inclusion probability is ``min(1, scale * size ** tilt)``, with ``scale`` chosen so that the expected word
    count equals ``rest``. Assuming that all documents above a given size are always included gives a lower bound on
    the scale. The bound is exact at the correct threshold, so the solution is the maximum over all sizes.
    """
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    split_targets_df = targets_df.withColumns(
        {"whole": full_copies, "rest": col("target") - full_copies * col("source_size")}
    )
    word_count = col("size") * col("docs")
    size_window = Window.partitionBy("key").orderBy("size")
    cumulative_df = size_counts_df.select(
        "key",
        F.sum(word_count).over(size_window).alias("words"),
        F.sum(word_count * F.pow("size", tilt)).over(size_window).alias("tilted"),
    )
    scale = try_divide(col("rest") - (col("source_size") - col("words")), "tilted")
    # Cast to single precision so that ranks do not depend on floating-point summation order.
    scales_df = (
        cumulative_df.join(split_targets_df, "key")
        .groupBy("key")
        .agg(F.max(scale).cast("float").alias("scale"))
    )
    return split_targets_df.join(scales_df, "key")


def _log_rank(uniform: Column, size: Column, scale: Column, tilt: float) -> Column:
    probability = least(scale * F.pow(size, tilt), lit(_MAX_PROBABILITY))
    return when(
        probability > 0,
        log(uniform / (1 - uniform)) - log(probability / (1 - probability)),
    )


def _compute_rank_cutoffs(
    units_df: DataFrame, params_df: DataFrame, tilt: float, scratch: Scratch
) -> DataFrame:
    """Find each source's rank cutoff (``last``) that brings the sample closest to its target size.

    To avoid sorting an entire source, word counts are aggregated into narrow rank buckets and only the bucket
    containing the cutoff is sorted. For a source with n rows, a bucket holds roughly sqrt(n) rows.
    """
    active_params_df = params_df.where(col("rest") > 0).select(
        "key", "rest", "scale", "docs"
    )
    rank = _log_rank(col("uniform"), col("size"), col("scale"), tilt)
    ranked_df = lookup_join(
        units_df.where(col("size") > 0), active_params_df, ["key"]
    ).withColumn("rank", rank)
    ranked_df = scratch.keep(
        ranked_df.select(
            "key",
            "rest",
            "size",
            "rank",
            floor(col("rank") * sqrt("docs")).alias("band"),
        )
    )

    buckets_df = ranked_df.groupBy("key", "rest", "band").agg(
        F.sum("size").alias("words")
    )
    buckets_df = buckets_df.withColumn(
        "before",
        F.sum("words").over(Window.partitionBy("key").orderBy("band")) - col("words"),
    )
    cutoff_buckets_df = (
        buckets_df.where(col("before") < col("rest"))
        .groupBy("key")
        .agg(F.max(struct("band", "before")).alias("at"))
    )

    rank_totals_df = ranked_df.groupBy("key", "rest", "band", "rank").agg(
        F.sum("size").alias("words")
    )
    candidates_df = rank_totals_df.join(
        cutoff_buckets_df.select("key", "at.*"), ["key", "band"]
    )
    cumulative_words = col("before") + F.sum("words").over(
        Window.partitionBy("key").orderBy("rank")
    )
    flagged_df = candidates_df.withColumn(
        "taken", cumulative_words - col("words") / 2 <= col("rest")
    )
    # If no row in the bucket is selected, set the cutoff just below its lowest rank.
    fallback_cutoff = F.min("rank") - greatest(F.abs(F.min("rank")), lit(1.0)) * 1e-15
    return flagged_df.groupBy("key").agg(
        coalesce(F.max(when(col("taken"), col("rank"))), fallback_cutoff).alias("last")
    )
