"""Trapezoid-rule integration of a table of requests.

A request has `request_id`, `bound_a`, `bound_b` and `n_intervals`. Cost scales with the interval
count rather than the row count, and can be heavily skewed toward one request. Grids are therefore
split into chunks, the chunks are repartitioned evenly, and their areas are summed per request.

Each task evaluates its grid points with NumPy, whose vectorised `power` is several times faster
than the JVM's. Only chunk parameters and areas are transferred between the JVM and Python.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import grids, integrands
from gaugeworks.functions.integrands import Integrand
from gaugeworks.functions.numeric import is_finite
from gaugeworks.session import materialize, get_parallelism

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(grids)
cloudpickle.register_pickle_by_value(integrands)

# A chunk takes a few milliseconds. Grids that would exceed _MAX_CHUNKS use larger chunks instead.
_INTERVALS_PER_CHUNK = 262_144
_MAX_CHUNKS = 262_144

# Slices are generated in repartitioned batches of this size, so no single task explodes a whole large request.
_SLICES_PER_RUN = 65_536


def is_valid_request() -> Column:
    """Check that a request has finite bounds and at least one interval."""
    return _has_finite_bounds() & (F.coalesce("n_intervals", F.lit(0)) >= 1)


def is_sliceable(domain_start: float = 0.0) -> Column:
    """Check that a request is valid, has no bound below `domain_start` and has at least one worker."""
    return (
        is_valid_request()
        & _in_domain(domain_start)
        & (F.coalesce("workers", F.lit(0)) >= 1)
    )


def integrate(
    requests: DataFrame,
    integrand: Integrand = integrands.standard,
    domain_start: float = 0.0,
) -> DataFrame:
    """Integrate each request and return its `outcome`, `integral` and `n_points`.

    The outcome is 'rejected' for an invalid request and 'undefined' if a bound is below `domain_start`.
    In both cases no points are evaluated and the results are null.
    """
    outcome = (
        F.when(~is_valid_request(), "rejected")
        .when(~_in_domain(domain_start), "undefined")
        .otherwise("ok")
    )
    is_ok = F.col("outcome") == "ok"
    ranges_df = requests.withColumn("outcome", outcome).withColumns(
        {
            "first_interval": F.lit(0),
            "intervals": F.when(is_ok, F.col("n_intervals")).otherwise(0),
        }
    )
    return _compute_areas(
        ranges_df, ["request_id", "outcome", "intervals"], {"area": integrand}
    ).select(
        "request_id",
        "outcome",
        F.when(is_ok, F.col("area")).alias("integral"),
        F.when(is_ok, F.col("intervals") + 1).alias("n_points"),
    )


def integrate_requests(
    requests: DataFrame, functions: Mapping[str, Integrand]
) -> DataFrame:
    """Compute the `integral` of each named `integrand` for each valid request, or null if it is undefined."""
    ranges_df = requests.filter(is_valid_request()).withColumns(
        {"first_interval": F.lit(0), "intervals": F.col("n_intervals")}
    )
    area_cols = {f"area_{index}": name for index, name in enumerate(functions)}
    areas_df = _compute_areas(
        ranges_df,
        ["request_id"],
        {column: functions[name] for column, name in area_cols.items()},
    )
    result_structs = (
        F.struct(
            F.lit(name).alias("integrand"),
            F.when(~F.isnan(column), F.col(column)).alias("integral"),
        )
        for column, name in area_cols.items()
    )
    return areas_df.select("request_id", F.inline(F.array(*result_structs)))


def integrate_slices(
    requests: DataFrame,
    integrand: Integrand = integrands.standard,
    domain_start: float = 0.0,
) -> DataFrame:
    """Split each sliceable request into `workers` contiguous slices and return each `area` with the total.

    Intervals are divided equally among the slices, with the remainder assigned to the last slice.
    """
    workers = F.col("workers").cast("long")
    slice_no = F.col("slice_no")
    run_start = F.col("run_start")
    slice_size = _integer_divide(F.col("n_intervals"), workers)
    slices_df = (
        requests.filter(is_sliceable(domain_start))
        .withColumn(
            "run_start",
            F.explode(F.sequence(F.lit(0), workers - 1, F.lit(_SLICES_PER_RUN))),
        )
        .repartition(get_parallelism(requests.sparkSession), "request_id", "run_start")
        .withColumn(
            "slice_no",
            F.explode(
                F.sequence(run_start, F.least(run_start + _SLICES_PER_RUN, workers) - 1)
            ),
        )
        .withColumns(
            {
                "slice_no": slice_no.cast("int"),
                "first_interval": slice_no * slice_size,
                "intervals": F.when(
                    slice_no == workers - 1,
                    F.col("n_intervals") - slice_no * slice_size,
                ).otherwise(slice_size),
            }
        )
    )
    keys = ["request_id", "slice_no", "first_interval", "intervals"]
    areas_df = materialize(_compute_areas(slices_df, keys, {"area": integrand}))
    # Materialize the totals: AQE only splits the skewed side of a join if the other side isn't an aggregation.
    totals_df = materialize(
        areas_df.groupBy("request_id").agg(F.sum("area").alias("total_area"))
    )
    n_points = F.when(F.col("intervals") > 0, F.col("intervals") + 1).otherwise(0)
    return areas_df.join(totals_df, "request_id").select(
        *keys, n_points.alias("n_points"), "area", "total_area"
    )


def refine_until_converged(
    requests: DataFrame,
    integrand: Integrand = integrands.standard,
    domain_start: float = 0.0,
    tolerance: float = 1e-6,
    max_intervals: int = 2**20,
) -> DataFrame:
    """Double each request's interval count until the integral's relative change is at most `tolerance`.

    Returns the final `intervals` and `integral`, and whether the request `converged` within
    `max_intervals`. That limit bounds a request's cost to milliseconds, so each is finished in
    one task and the job is a single pass rather than one pass per doubling.
    """

    @F.arrow_udf("intervals long, integral double, converged boolean")
    def refine_integral(a: pa.Array, b: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            results = grids.integrate_until_converged(
                integrand, a.to_numpy(), b.to_numpy(), tolerance, max_intervals
            )
        return pa.StructArray.from_arrays(
            list(results), names=["intervals", "integral", "converged"]
        )

    return (
        requests.filter(_has_finite_bounds() & _in_domain(domain_start))
        .repartition(get_parallelism(requests.sparkSession), "request_id")
        .select("request_id", refine_integral("bound_a", "bound_b").alias("result"))
        .select("request_id", "result.*")
    )


def _compute_areas(
    ranges_df: DataFrame, keys: Sequence[str], functions: Mapping[str, Integrand]
) -> DataFrame:
    """Compute each function's area over each row's `intervals`, starting at `first_interval`."""
    intervals = F.col("intervals")
    offset = F.col("_offset")
    chunk_size = F.greatest(
        F.lit(_INTERVALS_PER_CHUNK), _integer_divide(intervals, F.lit(_MAX_CHUNKS)) + 1
    )
    chunks_df = ranges_df.withColumn(
        "_offset",
        F.explode(
            F.sequence(F.lit(0), F.greatest(intervals - 1, F.lit(0)), chunk_size)
        ),
    ).repartition(get_parallelism(ranges_df.sparkSession))
    udf_args = (
        "bound_a",
        "bound_b",
        "n_intervals",
        F.col("first_interval") + offset,
        F.least(chunk_size, intervals - offset),
    )
    areas_df = chunks_df.select(
        *keys,
        *(
            _area_udf(function)(*udf_args).alias(name)
            for name, function in functions.items()
        ),
    )
    return areas_df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in functions))


def _area_udf(integrand: Integrand):
    @F.arrow_udf("double")
    def compute_area(
        a: pa.Array,
        b: pa.Array,
        n: pa.Array,
        first_interval: pa.Array,
        chunk_size: pa.Array,
    ) -> pa.Array:
        arguments = (
            column.to_numpy(zero_copy_only=False)
            for column in (a, b, n, first_interval, chunk_size)
        )
        with np.errstate(all="ignore"):
            return pa.array(grids.partial_areas(integrand, *arguments))

    return compute_area


def _has_finite_bounds() -> Column:
    return is_finite("bound_a") & is_finite("bound_b")


def _in_domain(domain_start: float) -> Column:
    return F.least("bound_a", "bound_b") >= domain_start


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
