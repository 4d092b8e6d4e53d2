"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source's target is first filled with full copies of all its documents. The remainder is sampled, with inclusion
probabilities proportional to each document's preference. Documents whose probability reaches 1 are always included;
the others are ranked by their random odds divided by their inclusion odds. The sample is the prefix of that ranking
whose size is closest to the remainder, so it is accurate to within half a document, whatever the unit of size.

To avoid sorting a whole source, a histogram of the ranks locates the bin containing the cutoff. Only that bin, which
holds about the square root of the source's row count, is sorted. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.documents import packed, unpack_rows
from tierlake.sources.workspace import ScratchDir

_MIN_PROBABILITY = 1e-12
# Lower than any log odds ratio that a random draw can produce.
_ALWAYS_SAMPLED_RANK = -1000.0


@dataclass(frozen=True, eq=False)
class MixSettings:
    """Settings for the size and composition of a data mix.

    ``weights`` has a ``weight`` for each ``source``. Null is a valid source, and sources without a positive weight are
    excluded. The total budget is ``volume`` times the corpus size. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed to the other sources by weight.

    ``size`` and ``preference`` are expressions over a document's columns, with null treated as zero. They default to
    the word count and its square root, which makes fragments less likely to be sampled than full documents.
    """

    weights: DataFrame
    volume: float = 1.0
    max_copies: int = 2
    size: Column | None = None
    preference: Column | None = None
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by code point with nulls last.

    Sources are numbered within each range partition, then offset by the row count of the preceding partitions.
    """
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = sorted_sources.selectExpr(
        "source",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    sources = ScratchDir(docs.sparkSession, "sources").store(indexed_sources)
    partition_stats = sources.groupBy("part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - n - first AS shift"
    )
    cycle_index = ((F.col("serial") + F.col("shift")) % len(weight_cycle)).cast("int")
    return sources.join(offsets, "part").select(
        "source", F.lit(list(weight_cycle))[cycle_index].alias("weight")
    )


def allocate(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and number of ``copies``.

    Random draws depend only on the seed, id and text, so results are deterministic and rows with the same id and text
    are included or excluded together. A zero-size document, such as a null text, is included in its source's full
    copies but is never sampled for the remainder.
    """
    doc_stats, plan = _plan_sampling(docs, settings)
    allocations = _join_source_stats(doc_stats, plan).withColumn(
        "copies", _copy_count()
    )
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Emit each row as many times as :func:`allocate` specifies, with a 1-based ``copy`` index."""
    _, plan = _plan_sampling(docs, settings)
    rows = _join_source_stats(_measure_documents(docs, settings), plan)
    replicated = rows.select(
        "row", F.posexplode(F.array_repeat(F.lit(True), _copy_count()))
    )
    return unpack_rows(replicated, copy=F.col("pos") + 1)


def _measure_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        if settings.size is None
        else settings.size
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "doc_id", "text"), 12)
        + 0.5
    ) / 2**52
    size = F.greatest(size.cast("long"), F.lit(0))
    columns = (
        F.col("doc_id"),
        F.col("source"),
        size.alias("size"),
        uniform_draw.alias("draw"),
    )
    if settings.preference is None:
        return packed(docs, *columns).withColumn("preference", F.sqrt("size"))
    return packed(
        docs,
        *columns,
        F.greatest(settings.preference.cast("double"), F.lit(0.0)).alias("preference"),
    )


def _plan_sampling(
    docs: DataFrame, settings: MixSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-document statistics and a sampling plan with each source's quota and cutoff rank."""
    scratch_dir = ScratchDir(docs.sparkSession, "mix")
    doc_stats = scratch_dir.store(_measure_documents(docs, settings).drop("row"))
    quotas = scratch_dir.store(_compute_quotas(doc_stats, settings, scratch_dir))

    def bin_by_rank(source_stats: DataFrame) -> DataFrame:
        ranked = _join_source_stats(
            doc_stats.where("size > 0"), source_stats
        ).withColumn("rank", _sampling_rank())
        return ranked.withColumn("bin", F.floor(F.col("rank") * F.sqrt("n_docs") / 4))

    cutoff_bins = _find_budget_cutoff(bin_by_rank(quotas), "bin", "rest").selectExpr(
        "source", "bin AS last_bin", "open AS room"
    )
    quotas_with_bins = scratch_dir.store(_join_source_stats(quotas, cutoff_bins))
    cutoff_ranks = _find_budget_cutoff(
        bin_by_rank(quotas_with_bins).where("bin = last_bin"), "rank", "room"
    )
    cutoffs = cutoff_ranks.selectExpr(
        "source", "rank AS last_rank", "2 * open >= size AS take_last"
    )
    return doc_stats, scratch_dir.store(_join_source_stats(quotas, cutoffs))


def _compute_quotas(
    doc_stats: DataFrame, settings: MixSettings, scratch_dir: ScratchDir
) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``whole``) and a remainder to sample (``rest``)."""
    # Sum as decimals, because a sum of doubles depends on row order.
    weighted_size = F.sum(
        (F.col("size") * F.col("preference")).cast("decimal(38, 12)")
    ).cast("double")
    aggregations = (
        F.sum("size").alias("source_size"),
        F.count("*").alias("n_docs"),
        weighted_size.alias("mass"),
    )
    weights = (
        settings.weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight.isNotNull(), size * settings.max_copies).otherwise(0)
    sources = scratch_dir.store(
        _join_source_stats(
            doc_stats.groupBy("source").agg(*aggregations), weights
        ).withColumn("cap", cap)
    )

    target = F.least("cap", weight * _solve_size_per_weight(sources, settings.volume))
    targets = sources.withColumn("target", target).drop("cap", "weight")
    full_copies = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return targets.withColumns(
        {"whole": full_copies.cast("int"), "rest": F.col("target") - full_copies * size}
    )


def _solve_size_per_weight(sources: DataFrame, volume: float) -> float:
    """Find the size per unit of weight by iteratively redistributing the excess from sources at their ``cap``."""
    size_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * size_per_weight
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _sampling_rank() -> Column:
    """Return the log of the ratio of a document's random odds to its inclusion odds."""
    inclusion_prob = F.greatest(
        F.try_divide(F.col("rest") * F.col("preference"), "mass"),
        F.lit(_MIN_PROBABILITY),
    )
    uniform_draw = F.col("draw")
    return F.when(inclusion_prob >= 1, _ALWAYS_SAMPLED_RANK).otherwise(
        F.log(uniform_draw / (1 - uniform_draw) * (1 - inclusion_prob) / inclusion_prob)
    )


def _copy_count() -> Column:
    rank = _sampling_rank()
    cutoff_rank = F.col("last_rank")
    is_sampled = (F.col("size") > 0) & (
        (rank < cutoff_rank) | ((rank == cutoff_rank) & F.col("take_last"))
    )
    return F.col("whole") + F.when(is_sampled, 1).otherwise(0)


def _find_budget_cutoff(df: DataFrame, order_col: str, budget_col: str) -> DataFrame:
    """Find the first ``order_col`` value at which each source's cumulative ``size`` exceeds its budget.

    The ``open`` column holds the budget remaining just before that value.
    """
    group_sizes = df.groupBy("source", budget_col, order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return group_sizes.withColumn("open", F.col(budget_col) - preceding_size).where(
        "open >= 0 AND open < size"
    )


def _join_source_stats(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    renamed_stats = source_stats.withColumnRenamed("source", "of_source")
    return df.join(
        renamed_stats, F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).drop("of_source")
