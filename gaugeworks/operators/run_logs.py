"""Parse and analyze the console logs of timed integration runs.

A log has `log_id`, `experiment_id`, `code_version`, `workers`, `run_no` and `log_text`.
`parse_run_logs` converts logs into *runs*, the input to most other functions in this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import parse_number, parse_whole_number
from gaugeworks.operators.selection import top_per_key
from gaugeworks.session import materialize

# The labels that the integration programs print before each value.
SECONDS_LABEL = "WALL CLOCK Time:"
CALLS_LABEL = "FUNC CALL COUNT:"
INTEGRAL_LABEL = "integral ="
INTERVALS_LABEL = "Grid of"

CONFIGURATION_KEYS = ("experiment_id", "code_version", "workers")


def parse_run_logs(logs: DataFrame) -> DataFrame:
    """Replace `log_text` with the parsed `seconds`, `func_calls` and `integral`, each null if unparseable.

    Values are matched by label rather than position to support both the threaded and the
    multi-process log format. If a label is repeated, its first occurrence is used.
    """
    labels = {
        "seconds": SECONDS_LABEL,
        "func_calls": CALLS_LABEL,
        "integral": INTEGRAL_LABEL,
    }
    tokens_df = logs.withColumns(
        {name: _token_after(label) for name, label in labels.items()}
    ).drop("log_text")
    return tokens_df.withColumns(
        {
            "seconds": parse_number(F.col("seconds")),
            "func_calls": parse_whole_number(F.col("func_calls")),
            "integral": parse_number(F.col("integral")),
        }
    )


def best_of_runs(runs: DataFrame) -> DataFrame:
    """Return each configuration's minimum run time, with the call count and integral of its first run."""
    first_run = F.min(F.struct("run_no", "log_id", "func_calls", "integral"))
    return runs.groupBy(*CONFIGURATION_KEYS).agg(
        F.count("*").alias("runs"),
        F.min("seconds").alias("min_seconds"),
        first_run["func_calls"].alias("func_calls"),
        first_run["integral"].alias("integral"),
    )


def fastest_configuration(runs: DataFrame) -> DataFrame:
    """Return each experiment's fastest configuration and its speedup over the best single-worker run.

    Ties are broken by ascending worker count, then by code version.
    """
    seconds = F.col("seconds")
    best_times_df = runs.groupBy(*CONFIGURATION_KEYS).agg(
        F.min(F.when(seconds > 0, seconds)).alias("seconds")
    )
    fastest = F.min(F.struct("seconds", "workers", "code_version"))
    return (
        best_times_df.filter(seconds.isNotNull())
        .groupBy("experiment_id")
        .agg(
            fastest["code_version"].alias("code_version"),
            fastest["workers"].alias("workers"),
            fastest["seconds"].alias("min_seconds"),
            F.count("*").alias("configurations"),
            F.min(F.when(F.col("workers") == 1, seconds)).alias("serial_seconds"),
        )
        .withColumn("speedup", F.col("serial_seconds") / F.col("min_seconds"))
    )


def audit_results(runs: DataFrame) -> DataFrame:
    """Find each experiment's most frequent integral and count the runs with a different or missing value.

    Ties for the mode resolve to the smallest integral.
    """
    integral = F.col("integral")
    count = F.col("count")
    counts_df = materialize(
        runs.groupBy("experiment_id", integral).agg(
            F.count("*").alias("count"), F.min("log_id").alias("first_log")
        )
    )
    non_null_count = F.when(integral.isNotNull(), count).otherwise(0)
    summary_df = counts_df.groupBy("experiment_id").agg(
        F.sum(count).alias("runs"),
        F.sum(count - non_null_count).alias("missing_runs"),
        F.min_by(integral, F.struct(-non_null_count, integral)).alias("usual_integral"),
        (F.sum(non_null_count) - F.max(non_null_count)).alias("deviating_runs"),
    )
    # Only one value is chosen as the mode, so the first deviation is among the first two distinct values.
    earliest_df = top_per_key(
        counts_df.filter(integral.isNotNull()),
        ["experiment_id"],
        [F.asc("first_log")],
        2,
        "place",
    )
    first_deviation = F.min(
        F.when(integral != F.col("usual_integral"), F.col("first_log"))
    )
    return (
        summary_df.join(earliest_df, "experiment_id", "left")
        .groupBy(*summary_df.columns)
        .agg(first_deviation.alias("first_deviating_log"))
    )


def audit_call_counts(logs: DataFrame) -> DataFrame:
    """Validate each log's call count against its `n_intervals` and record the result in `verdict`.

    A 'total' matches evaluating both endpoints of every interval, or reusing endpoints within each
    worker's slice. Missing or invalid values give 'unknown'. All other verdicts are `flagged`:
    'one_share' (only the first rank's count), 'undercount' (typical of a race condition on a
    shared counter) and 'overcount'.
    """
    labels = {"n_intervals": INTERVALS_LABEL, "func_calls": CALLS_LABEL}
    parsed_cols = (
        parse_whole_number(_token_after(label)).alias(name)
        for name, label in labels.items()
    )
    n = F.col("n_intervals").cast("decimal(20)")
    workers = F.col("workers")
    calls = F.col("func_calls")
    first_rank_calls = F.when(workers > n, 0).otherwise(
        F.expr("n_intervals div workers").cast("decimal(20)") + 1
    )
    verdict = (
        F.when(
            ~(calls.isNotNull() & (n >= 1) & (workers >= 1)).eqNullSafe(True), "unknown"
        )
        .when((calls == 2 * n) | calls.between(n + 1, n + F.least(workers, n)), "total")
        .when(calls == first_rank_calls, "one_share")
        .when(calls < 2 * n, "undercount")
        .otherwise("overcount")
    )
    audited_df = logs.select("log_id", *CONFIGURATION_KEYS, *parsed_cols).withColumn(
        "verdict", verdict
    )
    return audited_df.withColumn("flagged", ~F.col("verdict").isin("unknown", "total"))


def _token_after(label: str) -> Column:
    """Extract the token after the label's first occurrence, or an empty string if none follows on that line."""
    return F.regexp_extract("log_text", rf"\Q{label}\E[ \t]*(\S*)", 1)
