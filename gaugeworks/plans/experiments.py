"""Queries over the run logs and result files of timing experiments."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.numeric import present
from gaugeworks.jobs.timings import write_timing_table
from gaugeworks.operators import hypothesis, run_logs, timings
from gaugeworks.session import make_scratch_path
from gaugeworks.sources.tables import read_table


def run_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall time, call count and integral of each run."""
    metric_cols = ("seconds", "func_calls", "integral")
    return _read_runs(spark, data_dir).select(
        "log_id", *metric_cols, present(*metric_cols).alias("complete")
    )


def best_of_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the timing table, which holds the best time for each configuration."""
    return write_timing_table(
        read_table(spark, data_dir, "run_logs", spread=True),
        make_scratch_path(spark, "timings"),
    )


def fastest_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest code version and worker count for each experiment."""
    return run_logs.fastest_configuration(_read_runs(spark, data_dir))


def run_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all runs of an experiment logged the same integral."""
    return run_logs.audit_results(_read_runs(spark, data_dir))


def call_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's logged call count is a valid total for its grid size."""
    return run_logs.audit_call_counts(read_table(spark, data_dir, "run_logs"))


def version_timing_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare run times of code versions at the same worker count using pairwise Welch's t-tests."""
    results_df = hypothesis.pairwise_welch_tests(
        _read_runs(spark, data_dir),
        group="code_version",
        value="seconds",
        by=["experiment_id", "workers"],
    )
    return results_df.withColumnsRenamed(
        {"group_a": "version_a", "group_b": "version_b"}
    )


def timing_csv_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all result files by column name."""
    return _read_timings(spark, data_dir).drop("workers")


def timing_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's series of function call counts by worker count."""
    return timings.call_series(_read_timings(spark, data_dir))


def timing_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's call series as one numbered row per distinct point, which scales to any length."""
    return timings.call_series_points(_read_timings(spark, data_dir))


def speedup_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and parallel efficiency for each version and worker count."""
    return timings.speedups(_read_timings(spark, data_dir))


def serial_fraction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the serial fraction of each version's run time using Amdahl's law."""
    return timings.amdahl_fits(_read_timings(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_logs.parse_run_logs(read_table(spark, data_dir, "run_logs", spread=True))


def _read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.parse_timing_files(
        read_table(spark, data_dir, "timing_files", spread=True)
    )
