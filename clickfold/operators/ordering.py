"""Row numbering, running totals and top-k selection that avoid processing a whole table or group in one task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickfold.runtime import checkpointed, create_local_dataframe

# Maximum number of rows to number in a single task, when the row count is known.
ROWS_PER_TASK = 100_000


def top_k_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    To handle skew, each task first keeps only its local top ``k`` rows per group. Spark does this automatically,
    before the shuffle, for ``k`` up to ``windowGroupLimitThreshold``. A larger ``k`` costs an extra shuffle.
    """

    def select_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(
            df.withColumn("_task", F.spark_partition_id()), [*within, "_task"]
        ).drop("_task", "place")
    return select_top_k(df, within)


def top_k_per_group_with_total(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    total: Column,
) -> DataFrame:
    """Return :func:`top_k_per_group` with the aggregate ``total`` computed over all rows of each group.

    A window aggregate would pull every row of a hot group into one task; this joins at most ``k`` rows per group.
    """
    totals = df.groupBy(*within).agg(total.alias("total"))
    return top_k_per_group(df, within, order_by, k).join(totals, list(within))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number, ``place``, within each group. ``order_by`` must have no ties, and groups must be few.

    Pass ``row_count`` if it is already known: for small inputs this saves several passes.
    """
    if row_count is not None and row_count <= ROWS_PER_TASK:
        return df.withColumn(
            "place",
            F.row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .cast("long"),
        )
    return with_running_totals(df, order_by, F.lit(0), within).drop(
        "running_total", "total"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows like :func:`number_rows`, adding the ``running_total`` and ``total`` of an integer ``amount``.

    Rows are range-partitioned, and each partition is summed independently and then offset by the preceding ones.
    Range boundaries are sampled, so the partial sums are checkpointed: every later pass must see the same partitions.
    """
    partition_cols = [*within, "_slice"]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    numbered = checkpointed(
        partitioned.withColumns(
            {
                "_place": F.row_number().over(window),
                "_running": F.sum(amount).over(window),
            }
        )
    )
    sizes = numbered.groupBy(*partition_cols).agg(
        F.count("*").alias("rows"), F.sum(amount).alias("amount")
    )
    return numbered.join(
        F.broadcast(_range_offsets(sizes, within)), partition_cols
    ).selectExpr(
        *df.columns,
        "_rows_before + _place AS place",
        "_amount_before + _running AS running_total",
        "total",
    )


def _range_offsets(sizes: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the row and amount offsets of each range partition within its group, along with the group total.

    ``sizes`` is safe to collect: it has one row per shuffle partition, plus at most one per group.
    """
    row_counts = Counter()
    amounts = Counter()
    offsets = []
    for size in sorted(sizes.collect(), key=lambda row: row["_slice"]):
        group = tuple(size[name] for name in within)
        offsets.append(
            (
                group,
                {
                    **size.asDict(),
                    "_rows_before": row_counts[group],
                    "_amount_before": amounts[group],
                },
            )
        )
        row_counts[group] += size.rows
        amounts[group] += size.amount
    extra_fields = [
        StructField(name, LongType())
        for name in ("_rows_before", "_amount_before", "total")
    ]
    schema = StructType(
        [*(sizes.schema[name] for name in (*within, "_slice")), *extra_fields]
    )
    return create_local_dataframe(
        sizes.sparkSession,
        [{**offset, "total": amounts[group]} for group, offset in offsets],
        schema,
    )
