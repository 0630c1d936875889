"""Scaling behaviour of code versions, computed from the CSV result files of timing experiments.

`parse_timing_files` explodes each file into one row per data line, the input to the other functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import parse_number, present
from gaugeworks.functions.reuse import evaluate_once_per_row
from gaugeworks.operators import ordered
from gaugeworks.session import materialize

# Maps output column names to the CSV headers used in result files.
HEADERS = {
    "threads": "Threads",
    "ranks": "Ranks",
    "min_seconds": "MinTime(s)",
    "func_calls": "FuncCalls",
    "integral": "Integrand",
}

VERSION_KEYS = ("experiment_id", "code_version")


def parse_timing_files(files: DataFrame) -> DataFrame:
    """Parse each `file_text` into rows using its own CSV header, keeping the file's metadata columns.

    Blank lines and surrounding whitespace are ignored. Missing or non-numeric values become null.
    `workers` is the thread count or, in a file without that column, the rank count.
    """
    metadata_cols = [name for name in files.columns if name != "file_text"]
    lines = F.filter(F.split("file_text", r"\r?\n"), lambda line: line.rlike(r"\S"))
    header = F.transform(F.split(F.get("_lines", 0), ","), lambda name: F.trim(name))
    positions = [
        F.array_position("_header", csv_name).cast("int").alias(name)
        for name, csv_name in HEADERS.items()
    ]
    fields_df = (
        files.select(*metadata_cols, evaluate_once_per_row(lines).alias("_lines"))
        .withColumn("_header", header)
        .select(*metadata_cols, "_lines", F.struct(*positions).alias("_positions"))
        .select(
            *metadata_cols,
            "_positions",
            F.explode(F.slice("_lines", 2, F.size("_lines"))).alias("_line")
        )
        .withColumn("_fields", evaluate_once_per_row(F.split("_line", ",")))
    )

    def get_field(name: str) -> Column:
        return F.get("_fields", F.col("_positions")[name] - 1)

    typed_df = fields_df.withColumns(
        {
            "threads": get_field("threads").try_cast("int"),
            "ranks": get_field("ranks").try_cast("int"),
            "min_seconds": parse_number(get_field("min_seconds")),
            "func_calls": get_field("func_calls").try_cast("long"),
            "integral": parse_number(get_field("integral")),
        }
    )
    workers = F.when(F.col("_positions.threads") > 0, F.col("threads")).otherwise(
        F.col("ranks")
    )
    return typed_df.select(*metadata_cols, *HEADERS, workers.alias("workers"))


def call_series(timings: DataFrame) -> DataFrame:
    """Collect each version's (workers, func_calls) pairs into an ascending `points` array for plotting.

    Duplicate points are counted before the shuffle and expanded only in the final array. That array
    is a single value and must fit in a task's memory; `call_series_points` has no such limit.
    """
    point_counts = F.sort_array(F.collect_list(F.struct("point", "copies")))
    points = F.flatten(
        F.transform(
            point_counts, lambda x: F.array_repeat(x["point"], x["copies"].cast("int"))
        )
    )
    return (
        _counted_points(timings)
        .groupBy(*VERSION_KEYS)
        .agg(F.sum("copies").alias("n_points"), points.alias("points"))
    )


def call_series_points(timings: DataFrame) -> DataFrame:
    """Return a call series of any length as one row per distinct point, with its `point_no` and `copies`."""
    blocks_df = ordered.split_into_blocks(
        materialize(_counted_points(timings)), VERSION_KEYS, "point"
    )
    numbered_df = ordered.scan(
        blocks_df, VERSION_KEYS, "point", {"point_no": ordered.position()}
    )
    return numbered_df.select(*VERSION_KEYS, "point_no", "point.*", "copies")


def speedups(timings: DataFrame) -> DataFrame:
    """Compute the best time, `speedup` over a single worker and `efficiency` per version and worker count."""
    seconds = F.col("min_seconds")
    workers = F.col("workers")
    # Each window partition holds one row per worker count, regardless of the number of files.
    serial_seconds = F.min(F.when(workers == 1, seconds)).over(
        Window.partitionBy(*VERSION_KEYS)
    )
    speedup_df = _best_times(timings).withColumn("speedup", serial_seconds / seconds)
    return speedup_df.withColumn("efficiency", F.col("speedup") / workers)


def amdahl_fits(timings: DataFrame) -> DataFrame:
    """Fit Amdahl's law, time = serial + parallel / workers, to each version's best times.

    `serial_fraction` is the fraction of the single-worker time that cannot be parallelized. The
    fit uses least squares and is null for a version timed at only one worker count.
    """
    seconds = F.col("min_seconds")
    inverse_workers = 1 / F.col("workers")
    serial = F.regr_intercept(seconds, inverse_workers)
    parallel = F.regr_slope(seconds, inverse_workers)
    return (
        _best_times(timings)
        .groupBy(*VERSION_KEYS)
        .agg(
            F.count("*").alias("worker_counts"),
            serial.alias("serial_seconds"),
            parallel.alias("parallel_seconds"),
            F.try_divide(serial, serial + parallel).alias("serial_fraction"),
        )
    )


def _counted_points(timings: DataFrame) -> DataFrame:
    counts_df = (
        timings.filter(present("workers", "func_calls"))
        .groupBy(*VERSION_KEYS, "workers", "func_calls")
        .count()
    )
    return counts_df.select(
        *VERSION_KEYS,
        F.struct("workers", "func_calls").alias("point"),
        F.col("count").alias("copies")
    )


def _best_times(timings: DataFrame) -> DataFrame:
    valid_df = timings.filter((F.col("workers") >= 1) & (F.col("min_seconds") > 0))
    return valid_df.groupBy(*VERSION_KEYS, "workers").agg(
        F.min("min_seconds").alias("min_seconds")
    )
