"""Sample size planning for conversion rate experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.experiments.parametric import ALPHA
from wagerlake.functions.distributions import approximate_normal_quantile
from wagerlake.operators.acquisition import depositors
from wagerlake.sources.sportsbook import Sportsbook

POWER = 0.80

PLANNED_LIFTS = (0.05, 0.10, 0.20)
PLANNED_POWERS = (0.70, 0.80, 0.90)


def with_required_sample_size(designs: DataFrame) -> DataFrame:
    """Add ``required_n``, the per-arm sample size for a two-sided proportion test.

    ``designs`` must have ``baseline_rate`` and ``min_detectable`` (relative lift) columns;
    ``alpha`` and ``power`` are optional. The result is null if the lift is zero or if the baseline
    or target rate is outside (0, 1).
    """
    alpha = (
        F.col("alpha").cast("double") if "alpha" in designs.columns else F.lit(ALPHA)
    )
    power = (
        F.col("power").cast("double") if "power" in designs.columns else F.lit(POWER)
    )
    baseline = F.col("baseline_rate").cast("double")
    target = baseline * (1 + F.col("min_detectable").cast("double"))
    pooled = (baseline + target) / 2

    null_stddev = F.sqrt(2 * pooled * (1 - pooled))
    alternative_stddev = F.sqrt(baseline * (1 - baseline) + target * (1 - target))
    numerator = (
        approximate_normal_quantile(1 - alpha / 2) * null_stddev
        + approximate_normal_quantile(power) * alternative_stddev
    )
    # Round off floating-point error so that, for example, 5/6 with a 20% lift equals 1.
    is_valid = (F.least(baseline, target) > 0) & (
        F.round(F.greatest(baseline, target), 14) < 1
    )
    sample_size = F.ceil(F.try_divide(numerator, target - baseline) ** 2)
    return designs.withColumn("required_n", F.when(is_valid, sample_size))


def sample_size_plan(
    book: Sportsbook,
    lifts: Sequence[float] = PLANNED_LIFTS,
    powers: Sequence[float] = PLANNED_POWERS,
) -> DataFrame:
    """Compute per-arm sample sizes by lift and power, from each country's first-deposit rate."""
    designs = (
        book.users.join(depositors(book), "user_id", "left")
        .groupBy("country_code")
        .agg((F.count("has_deposited") / F.count("*")).alias("baseline_rate"))
        .withColumn("min_detectable", F.explode(F.lit(list(lifts))))
        .withColumn("power", F.explode(F.lit(list(powers))))
        .select("country_code", "min_detectable", "power", "baseline_rate")
    )
    return with_required_sample_size(designs)
