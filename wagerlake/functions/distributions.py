"""Normal and Student's t distributions as column expressions.

Spark SQL has no built-in special functions, but it ships Commons Math, which ``reflect`` can
call. These expressions are intended for aggregated data (one row per test), not raw observations.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each Newton step grows the estimate by at least 50% until it nears the root, so this is enough
# to converge for any practical significance level, even at one degree of freedom.
_NEWTON_STEPS = 40

# Above this many degrees of freedom the beta function's argument is too close to 1, and the
# normal approximation 26.7.8 in Abramowitz and Stegun is more accurate.
_MAX_BETA_DF = 100_000

# Coefficients of the rational approximation 26.2.23 in Abramowitz and Stegun, by ascending degree.
_QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR = (1.0, 1.432788, 0.189269, 0.001308)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    """Call a Commons Math special function, returning null if the first argument is null."""
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    result = F.reflect(java_class, F.lit(method), *(arg.cast("double") for arg in args))
    return F.when(args[0].isNotNull(), result.cast("double"))


def normal_critical_value(alpha: float) -> float:
    """Return the two-sided critical z value at significance level ``alpha``."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    return NormalDist().inv_cdf(1 - alpha / 2)


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    equivalent_z = t * (1 - 1 / (4 * dof)) / F.sqrt(1 + t * t / (2 * dof))
    return F.when(dof > _MAX_BETA_DF, normal_p_value(equivalent_z)).otherwise(
        _call_special_function(
            "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
        )
    )


def student_critical_value(alpha: float, dof: Column) -> Column:
    """Return the two-sided critical t value at significance level ``alpha``.

    Newton's method starts from the normal critical value. That value is a lower bound and the
    tail probability is convex, so the iteration converges without overshooting.
    """

    def newton_step(t: Column, _step: Column) -> Column:
        log_beta = _call_special_function("Beta", "logBeta", dof / 2, F.lit(0.5))
        density = F.exp(-log_beta - (dof + 1) / 2 * F.log1p(t * t / dof)) / F.sqrt(dof)
        return t + (student_p_value(t, dof) - alpha) / (2 * density)

    steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
    return F.aggregate(steps, F.lit(normal_critical_value(alpha)), newton_step)


def approximate_normal_quantile(probability: Column) -> Column:
    """Approximate the standard normal quantile to within 0.00045, for sample size planning."""
    t = F.sqrt(-2 * F.log(F.least(probability, 1 - probability)))

    def eval_polynomial(coefficients: tuple[float, ...]) -> Column:
        return sum(
            coefficient * t**power for power, coefficient in enumerate(coefficients)
        )

    upper_z = t - eval_polynomial(_QUANTILE_NUMERATOR) / eval_polynomial(
        _QUANTILE_DENOMINATOR
    )
    return F.when(probability < 0.5, -upper_z).otherwise(upper_z)
