"""Entry points for numerical integration."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.integrands import Integrand, standard
from gaugeworks.operators import quadrature
from gaugeworks.session import create_report_df

_log = logging.getLogger(__name__)

REQUEST_SCHEMA = (
    "request_id bigint, bound_a double, bound_b double, n_intervals bigint, workers int"
)


def create_single_request(
    spark: SparkSession, a: float, b: float, n: int, workers: int = 1
) -> DataFrame:
    """Create a DataFrame containing a single integration request."""
    return create_report_df(spark, [(0, a, b, n, workers)], REQUEST_SCHEMA)


def integrate_range(
    spark: SparkSession,
    a: float,
    b: float,
    n: int,
    integrand: Integrand = standard,
    domain_start: float = 0.0,
) -> DataFrame:
    """Integrate from `a` to `b` over `n` intervals, distributed across the cluster, and return one row."""
    return quadrature.integrate(
        create_single_request(spark, a, b, n), integrand, domain_start
    ).drop("request_id")


def integrate_request_slices(
    requests_df: DataFrame, integrand: Integrand = standard, domain_start: float = 0.0
) -> DataFrame:
    """Compute the partial area of each slice of each request. Skip invalid requests and log their count."""
    skipped_count = requests_df.filter(~quadrature.is_sliceable(domain_start)).count()
    _log.info(
        "skipping %d requests with unusable bounds, intervals or workers", skipped_count
    )
    return quadrature.integrate_slices(requests_df, integrand, domain_start)
