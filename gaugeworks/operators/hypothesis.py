"""Welch's unequal-variance t-test and false discovery rate control, scalable to millions of tests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import finite_or_null, is_finite
from gaugeworks.functions.statistics import moments, student_t_p_value
from gaugeworks.operators import ordered
from gaugeworks.session import materialize, get_parallelism

TEST_COLUMNS = ("t_stat", "dof", "p_value")


def with_welch_test(summaries: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Add `t_stat` (first minus second), `dof` and `p_value`, given two `moments` columns.

    Uses unrounded Welch-Satterthwaite degrees of freedom. All three outputs are null if either
    sample has fewer than two values or both have zero variance.
    """
    a, b = F.col(first_col), F.col(second_col)
    squared_se_a = F.try_divide(a["variance"], a["n"])
    squared_se_b = F.try_divide(b["variance"], b["n"])
    squared_se = squared_se_a + squared_se_b
    dof_term_a = F.try_divide(F.try_divide(squared_se_a, squared_se) ** 2, a["n"] - 1)
    dof_term_b = F.try_divide(F.try_divide(squared_se_b, squared_se) ** 2, b["n"] - 1)
    return summaries.withColumns(
        {
            "t_stat": F.try_divide(a["mean"] - b["mean"], F.sqrt(squared_se)),
            "dof": F.try_divide(F.lit(1.0), dof_term_a + dof_term_b),
        }
    ).withColumn("p_value", student_t_p_value(F.col("t_stat"), F.col("dof")))


def welch_test(
    df: DataFrame,
    value_cols: Sequence[str],
    sample_filters: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's t-test on each of `value_cols` for each `by` group, in a single aggregation.

    `sample_filters` maps two sample names to their row predicates; t is for the first minus the
    second. Returns one row per group and `variable`, with a column named after each sample
    containing the `moments` of its finite values.
    """
    summary_structs = [
        F.struct(
            F.lit(value).alias("variable"),
            *(
                moments(F.when(predicate, finite_or_null(value))).alias(sample)
                for sample, predicate in sample_filters.items()
            ),
        )
        for value in value_cols
    ]
    summaries = (
        df.groupBy(*by)
        .agg(F.array(*summary_structs).alias("_tests"))
        .select(*by, F.inline("_tests"))
    )
    return with_welch_test(summaries, *sample_filters)


def sizes_and_means(*samples: str) -> list[Column]:
    """Flatten `moments` columns into `n_<sample>` for every sample, followed by `mean_<sample>`."""
    return [
        F.col(sample)[field].alias(f"{field}_{sample}")
        for field in ("n", "mean")
        for sample in samples
    ]


def pairwise_welch_tests(
    df: DataFrame, group: str, value: str, by: Sequence[str] = (), tile_size: int = 256
) -> DataFrame:
    """Run Welch's t-test on `value` for every pair of groups sharing a `by` key, with `group_a` < `group_b`.

    Rows are aggregated to one summary per group before the self-join. The join is partitioned
    into tiles of about `tile_size` by `tile_size`, which distributes keys with many groups
    across tasks. Rows with a null in `group` or `by` are excluded.
    """
    summaries = materialize(
        df.filter(F.col(group).isNotNull())
        .groupBy(*by, F.col(group).alias("_group"))
        .agg(moments(finite_or_null(value)).alias("_moments"))
        .filter(F.col("_moments.n") > 0)
    )
    grid_widths = summaries.groupBy(*by).agg(
        F.ceil(F.count("*") / tile_size).alias("_width")
    )
    with_grid_width = (
        summaries.join(grid_widths, list(by))
        if by
        else summaries.withColumn("_width", grid_widths.scalar())
    )
    join_keys = [*by, "_tile_row", "_tile_column"]

    def build_join_side(name: str, hash_axis: str, replication_axis: str) -> DataFrame:
        return with_grid_width.select(
            *by,
            F.col("_group").alias(f"group_{name}"),
            F.col("_moments").alias(name),
            F.pmod(F.xxhash64("_group"), F.col("_width")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias(
                replication_axis
            ),
        ).repartition(get_parallelism(df.sparkSession), *join_keys)

    pairs = build_join_side("a", "_tile_row", "_tile_column").join(
        build_join_side("b", "_tile_column", "_tile_row"), join_keys
    )
    results = with_welch_test(
        pairs.filter(F.col("group_a") < F.col("group_b")), "a", "b"
    )
    return results.select(
        *by, "group_a", "group_b", *sizes_and_means("a", "b"), *TEST_COLUMNS
    )


def with_fdr_correction(
    tests: DataFrame, key: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value` for each `p_value` and a `discovery` flag for q <= `alpha`.

    With m tests ranked by ascending p, q is the minimum p * m / rank at or after a test's own
    rank. Tests without a finite p-value are dropped. `key` identifies a test and breaks ties,
    which lets many equal p-values be split across tasks without affecting the q-values.
    """
    tests = materialize(tests.filter(is_finite("p_value"))).withColumn(
        "_order", F.struct("p_value", *key)
    )
    with_blocks = ordered.split_into_blocks(tests, [], "_order")
    ranked = ordered.scan(
        with_blocks,
        [],
        "_order",
        {"_rank": ordered.position(), "_m": ordered.group_sum(F.lit(1))},
    )
    scaled_p_value = F.col("p_value") * (F.col("_m") / F.col("_rank"))
    return (
        ordered.scan(
            ranked,
            [],
            "_order",
            {"q_value": ordered.running_min(scaled_p_value)},
            descending=True,
        )
        .withColumn("discovery", F.col("q_value") <= alpha)
        .drop("_order", "_rank", "_m", ordered.BLOCK)
    )
