"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document, plus a sample for the
remaining 0.4. Targets are word counts, but Pareto sampling selects a fixed number of documents. Each source is
therefore stratified by document length, so that a stratum's document count approximates its word count up to a factor.
Within a stratum, inclusion probabilities are proportional to a measure column, and the documents with the lowest ratio
of random odds to inclusion odds are selected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.llm.columns import WORD_PATTERN, let, unpack_structs, sanitize_text
from clickfold.operators.joins import lookup
from clickfold.operators.ordering import number_rows
from clickfold.runtime import checkpointed, stage_to_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

STRATA_PER_DOUBLING = 4
# Measures are quantized to this many levels per doubling to keep each stratum's histogram small.
LEVELS_PER_DOUBLING = 64
# Log-rank magnitude that no random rank can reach. Documents with inclusion probability 1 get its negation.
CERTAINTY_RANK = 1000.0


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add a ``size`` column with each document's word count, or 0 for null text."""
    return docs.withColumn(
        "size", F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = number_rows(
            sources_df, [F.asc_nulls_last("source")], row_count=sources_df.count()
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        ).drop("place")

    return add_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 3,
    measure: str = "size",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``inclusion`` and ``copies`` to ``docs`` (doc_id, source, size).

    A total of ``budget`` times the corpus size is allocated across sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, so no document gets more than ``max_epochs`` copies. ``inclusion`` is the
    probability that a document gets one copy beyond its guaranteed copies. Among documents of the same source and
    similar size, it is proportional to the ``measure`` column, such as a quality score. Sampling is deterministic for
    a given ``seed`` and set of rows, regardless of row order.

    A null source is treated as its own source. Documents with a null or non-positive size get no copies, and those
    with a null or non-positive measure get only their guaranteed copies. Duplicate rows are all counted, and are
    either all selected or all skipped. Other columns pass through unless an output column of the same name overwrites
    them. Empty input returns an empty result.
    """
    unit = _sampling_unit(measure, seed)
    units_df = stage_to_parquet(docs.select(unit.alias("unit")).select("unit.*"))
    histogram_df = checkpointed(
        units_df.groupBy("stratum", "measure").agg(
            F.count("*").alias("documents"), F.sum("size").alias("size")
        )
    )
    sources_df = checkpointed(
        histogram_df.groupBy("stratum.source").agg(F.sum("size").alias("source_size"))
    )
    strata_df = checkpointed(
        _build_sampling_design(
            histogram_df,
            allocate_source_targets(weight_fn(sources_df), budget, max_epochs),
        )
    )
    sampling_plan_df = checkpointed(
        strata_df.join(_find_rank_cutoffs(units_df, strata_df), "stratum", "left")
    )

    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    packed_df = docs.select(F.struct("*").alias("row"), unit.alias("unit")).select(
        "row", "unit.*"
    )
    is_sampled = F.coalesce(
        F.isnotnull("measure") & (_sampling_rank() <= F.col("cutoff")), F.lit(False)
    )
    result = F.struct(
        "source_size",
        "target",
        _inclusion_probability().alias("inclusion"),
        F.when(F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int"))
        .otherwise(0)
        .alias("copies"),
    )
    return unpack_structs(
        lookup(packed_df, sampling_plan_df, ["stratum"]), "row", result
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a 1-based ``copy`` index."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def allocate_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` to (source, source_size, weight), redistributing the excess of capped sources by weight."""
    capacity = F.col("source_size").cast("double") * max_epochs
    weight = F.greatest("weight", F.lit(0.0))
    size_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * budget - F.zeroifnull(
            F.sum(F.when(is_capped, capacity))
        )
        next_size_per_weight = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources_df.withColumn(
                "target", F.least(capacity, weight * size_per_weight)
            )
        size_per_weight = next_size_per_weight


def _sampling_unit(measure: str, seed: int) -> Column:
    """Build a struct of a document's sampling inputs. The stratum is a struct so that joins on it are null-safe."""
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    size_bucket = F.floor(F.log2(size) * STRATA_PER_DOUBLING)
    measure_level = F.round(
        F.log2(F.nanvl(F.col(measure).cast("double"), F.lit(0.0))) * LEVELS_PER_DOUBLING
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", size, F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    return F.struct(
        F.struct(
            F.col("source").cast("string").alias("source"), size_bucket.alias("band")
        ).alias("stratum"),
        size.alias("size"),
        F.pow(2.0, measure_level / LEVELS_PER_DOUBLING).alias("measure"),
        uniform.alias("uniform"),
    )


def _build_sampling_design(histogram_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return each stratum's source totals, ``sample_size``, and ``scale`` factor from measure to probability."""
    eligible_count = F.when(F.isnotnull("measure"), F.col("documents"))
    strata_df = histogram_df.groupBy("stratum").agg(
        F.sum("size").alias("size"),
        F.zeroifnull(F.sum(eligible_count)).alias("documents"),
        F.zeroifnull(F.sum(F.when(F.isnotnull("measure"), F.col("size")))).alias(
            "eligible_size"
        ),
        F.expr(
            "coalesce(round(sum(size * measure) / sum(documents * measure), 6), 0) AS size_per_draw"
        ),
    )
    strata_by_source_df = strata_df.groupBy(
        F.struct("stratum.source").alias("key")
    ).agg(F.sort_array(F.collect_list(F.struct("*")), asc=False).alias("strata"))
    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    allocation_df = strata_by_source_df.join(
        targets_df.withColumn("key", F.struct("source")), "key"
    ).select(
        "source_size",
        "target",
        F.floor(epochs).cast("int").alias("whole_copies"),
        F.inline(_allocate_sample_sizes(F.col("strata"), epochs % 1)),
    )

    # Probabilities are capped at 1 and must sum to the sample size. Fixing the k largest at 1 determines the scale
    # for the rest, and the correct k is the one that maximizes that scale.
    preceding_window = (
        Window.partitionBy("stratum")
        .orderBy(F.desc("measure"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_window = preceding_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    splits_df = histogram_df.filter("measure IS NOT NULL").select(
        "stratum",
        F.zeroifnull(F.sum("documents").over(preceding_window)).alias("certain"),
        F.sum(F.col("documents") * F.col("measure"))
        .over(remaining_window)
        .alias("rest"),
    )
    scale = F.expr("max((sample_size - certain) / rest) AS scale")
    return (
        allocation_df.join(splits_df, "stratum", "left")
        .groupBy(*allocation_df.columns)
        .agg(scale)
    )


def _allocate_sample_sizes(strata: Column, fraction: Column) -> Column:
    """Allocate sample sizes to a source's strata, longest documents first so shorter ones absorb rounding error."""

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_size = acc["owed"] + fraction * stratum["size"]
        rounded_count = F.round(
            F.try_divide(target_size, stratum["size_per_draw"])
        ).cast("long")

        def update_accumulator(count: Column) -> Column:
            expected_size = F.least(
                count * stratum["size_per_draw"], stratum["eligible_size"]
            )
            return F.struct(
                (target_size - expected_size).alias("owed"),
                F.array_append(acc["counts"], count).alias("counts"),
            )

        return let(
            F.least(F.greatest(rounded_count, F.lit(0)), stratum["documents"]),
            update_accumulator,
        )

    def with_sample_size(stratum: Column, count: Column) -> Column:
        fields = (stratum[name].alias(name) for name in ("stratum", "documents"))
        return F.struct(*fields, count.alias("sample_size"))

    initial_acc = F.expr(
        "named_struct('owed', 0D, 'counts', cast(array() AS array<bigint>))"
    )
    return F.zip_with(
        strata,
        F.aggregate(strata, initial_acc, allocate_stratum)["counts"],
        with_sample_size,
    )


def _inclusion_probability() -> Column:
    return F.least(F.zeroifnull(F.col("measure") * F.col("scale")), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return the sort key: the log ratio of random odds to inclusion odds, with the random value as a tiebreaker."""
    inclusion = _inclusion_probability()
    uniform = F.col("uniform")
    log_ratio = (
        F.log(uniform) - F.log1p(-uniform) - F.log(inclusion) + F.log1p(-inclusion)
    )
    return F.struct(
        F.when(inclusion >= 1, -CERTAINTY_RANK).otherwise(log_ratio).alias("log_ratio"),
        uniform,
    )


def _find_rank_cutoffs(units_df: DataFrame, strata_df: DataFrame) -> DataFrame:
    """Find the rank of the last sampled document in each stratum without sorting the whole stratum.

    Ranks are counted in buckets, and only the bucket containing the cutoff is sorted. The probabilities sum to the
    sample size, so the cutoff is near an odds ratio of 1. Buckets are narrow there and widen geometrically, so a
    stratum of any size has a few dozen buckets, and the cutoff bucket holds about sqrt(n) of its n rows.
    """
    ranked_df = lookup(
        units_df.filter("measure IS NOT NULL"), strata_df, ["stratum"]
    ).filter("sample_size > 0")
    bucket = F.floor(2 * F.asinh(_sampling_rank()["log_ratio"] * F.sqrt("documents")))
    ranked_df = ranked_df.select(
        "stratum", "sample_size", _sampling_rank().alias("cutoff"), bucket.alias("cell")
    )

    preceding_window = (
        Window.partitionBy("stratum")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = ranked_df.groupBy("stratum", "sample_size", "cell").count()
    buckets_df = buckets_df.withColumn(
        "needed",
        F.col("sample_size") - F.zeroifnull(F.sum("count").over(preceding_window)),
    )
    cutoff_buckets_df = checkpointed(
        buckets_df.filter("needed BETWEEN 1 AND count").select(
            "stratum", "cell", "needed"
        )
    )

    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("cutoff"))
    candidates_df = lookup(ranked_df, cutoff_buckets_df, ["stratum", "cell"]).filter(
        "needed IS NOT NULL"
    )
    return (
        candidates_df.withColumn("place", row_number)
        .filter("place = needed")
        .select("stratum", "cutoff")
    )
