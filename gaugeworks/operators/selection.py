"""Per-key row selection. Both operators reduce rows before the shuffle to limit the cost of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_as: str
) -> DataFrame:
    """Return the top `k` rows per key, sorted by `order`, with a 1-based rank in the column `rank_as`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_as, rank).filter(F.col(rank_as) <= k)


def greatest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on partitioning or row order.
    `count_as` names an optional column holding each key's row count before deduplication.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *order)]
    max_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *tiebreak_cols)).alias("_winner"),
        F.count("*").alias("_rows"),
    )
    output_cols = [
        name if name in keys else F.col("_winner")[name].alias(name)
        for name in rows.columns
    ]
    if count_as:
        output_cols.append(F.col("_rows").alias(count_as))
    return max_df.select(*output_cols)
