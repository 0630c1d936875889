"""Job that builds the timing table from benchmark run logs."""

from pyspark.sql import DataFrame

from gaugeworks.operators import run_logs
from gaugeworks.session import materialize
from gaugeworks.sources.outputs import write_csv_table


def write_timing_table(logs_df: DataFrame, csv_path: str) -> DataFrame:
    """Write the best time for each configuration as CSV, overwriting any existing table, and return the result."""
    best_times_df = materialize(run_logs.best_of_runs(run_logs.parse_run_logs(logs_df)))
    write_csv_table(best_times_df, csv_path)
    return best_times_df
