"""Sample moments and the Student t distribution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions.reuse import bind

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-300

# Approximate percentiles have a relative rank error below 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
_NORMAL_APPROX_DOF = 1e6


def moments(value: Column) -> Column:
    """Aggregate non-null values into a struct of `n`, `mean` and sample `variance`.

    A constant sample (min equals max) gets a variance of exactly 0. Merging partial variances
    can leave a floating-point error near 1e-32, which a t-test would divide by.
    """
    n = F.count(value)
    is_constant = F.min(value) == F.max(value)
    return F.struct(
        n.alias("n"),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
        F.when(n > 1, F.when(is_constant, 0.0).otherwise(F.var_samp(value))).alias(
            "variance"
        ),
    )


def student_t_p_value(t_stat: Column, dof: Column) -> Column:
    """Compute the two-tailed p-value of Student's t with `dof` degrees of freedom, which may be fractional.

    The tail is the regularised incomplete beta function I(dof / (dof + t^2); dof/2, 1/2). It is
    computed directly because 1 - CDF rounds to 0 below about 1e-16. Where the first argument
    is close enough to 1 to lose precision, two alternatives are used: the complement for
    small t, and the normalising transformation of Hill (1970, Algorithm 395) for very large
    degrees of freedom.
    """
    t_squared = t_stat * t_stat
    half = F.lit(0.5)
    deviance = (dof - 0.5) * F.log1p(t_squared / dof)
    z = F.sqrt(deviance) * (1 + (deviance + 3) / (48 * dof * dof))
    p_value = (
        F.when(t_stat.isNull() | dof.isNull(), None)
        .when(
            dof > _NORMAL_APPROX_DOF,
            _call_special_function("Erf", "erfc", z * F.sqrt(half)),
        )
        .when(
            t_squared < 1,
            1 - _incomplete_beta(t_squared / (dof + t_squared), half, dof / 2),
        )
        .otherwise(_incomplete_beta(dof / (dof + t_squared), dof / 2, half))
    )
    return bind(p_value, lambda p: F.when(p < MIN_P_VALUE, 0.0).otherwise(p))


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    """Call a special function from Commons Math (bundled with Spark) via JVM reflection."""
    return F.try_reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *args
    ).cast("double")
