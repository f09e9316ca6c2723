"""Nonparametric rank and median comparisons for heavy-tailed metrics."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.ranking import with_position, with_weight_below
from wagerlake.experiments.metrics import ARMS
from wagerlake.experiments.parametric import (
    ALPHA,
    HAS_BOTH_ARMS,
    TEST_KEY,
    filter_valid_observations,
)
from wagerlake.functions.distributions import normal_p_value

# Without ties, the p-value is exact if the smaller arm has at most this many users.
MAX_EXACT_ARM_SIZE = 8

BOOTSTRAP_REPLICATES = 1000


def _exact_lower_tail(u: Column, min_n: Column, max_n: Column) -> Column:
    """Compute the exact P(U <= ``u``) under the null hypothesis of equally likely rankings."""

    @F.udf("double", useArrow=True)
    def lower_tail(u: int | None, m: int, n: int) -> float | None:
        # The number of rankings is the coefficient of q^u in the product of
        # (1 - q^(n+i)) / (1 - q^i) for i = 1..m, divided by (1 - q). Halving u at each step (Bostan
        # and Mori, 2021) takes a few thousand operations, regardless of the larger arm's size.
        if u is None:
            return None

        def multiply_by_binomial(polynomial: dict, power: int, sign: int) -> dict:
            product = Counter(polynomial)
            product.update({e + power: sign * coeff for e, coeff in polynomial.items()})
            return product

        numerator, divisors = {0: 1}, [1, *range(1, m + 1)]
        for i in range(1, m + 1):
            numerator = multiply_by_binomial(numerator, n + i, -1)
        while u:
            for power in divisors:
                if power % 2:
                    numerator = multiply_by_binomial(numerator, power, 1)
            divisors = [power if power % 2 else power // 2 for power in divisors]
            numerator = {
                e // 2: coeff for e, coeff in numerator.items() if e % 2 == u % 2
            }
            u //= 2
        return numerator.get(0, 0) / math.comb(m + n, m)

    return lower_tail(u, min_n, max_n)


def mann_whitney(
    observations: DataFrame, alpha: float = ALPHA, by: Sequence[str] = TEST_KEY
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on each group that has both arms.

    ``statistic`` is the treatment arm's U, computed from a histogram of the values to avoid
    pairwise comparisons. The p-value is exact when one arm is small and there are no ties.
    Otherwise it uses the normal approximation with tie and continuity corrections.
    """
    histogram = (
        filter_valid_observations(observations)
        .groupBy(*by, F.col("metric_value").cast("double").alias("value"))
        .agg(*(F.count_if(F.col("variant") == arm).alias(arm) for arm in ARMS))
    )
    test_stats = (
        with_weight_below(histogram, by, "value", "control")
        .groupBy(*by)
        .agg(
            *(F.sum(arm).alias(f"{arm}_n") for arm in ARMS),
            F.expr("sum(treatment * (weight_below + control / 2))").alias("statistic"),
            F.expr("sum(pow(control + treatment, 3) - (control + treatment))").alias(
                "ties"
            ),
        )
        .where(HAS_BOTH_ARMS)
    )
    n = F.expr("double(control_n + treatment_n)")
    pair_count = F.expr("double(control_n) * treatment_n")
    lower_u = F.least("statistic", pair_count - F.col("statistic"))
    variance = pair_count / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    deviation = pair_count / 2 - lower_u - 0.5
    z = F.when(
        (deviation > 0) & (variance > 0), deviation / F.sqrt(variance)
    ).otherwise(0)

    min_n = F.least("control_n", "treatment_n")
    max_n = F.greatest("control_n", "treatment_n")
    is_exact = (min_n <= MAX_EXACT_ARM_SIZE) & (F.col("ties") == 0)
    exact_p = 2 * _exact_lower_tail(
        F.when(is_exact, lower_u.cast("bigint")), min_n, max_n
    )
    return (
        test_stats.withColumn(
            "p_value", F.least(F.coalesce(exact_p, normal_p_value(z)), F.lit(1.0))
        )
        .withColumn("is_significant", F.col("p_value") < alpha)
        .drop("ties")
    )


def _sample_middle_order_statistics(size: Column, seed: Column) -> Column:
    """Sample the two middle order statistics of ``size`` uniform draws (equal for odd sizes).

    The median of 2k - 1 draws follows Beta(k, k) and is sampled with Ulrich's method (1984). For
    an even size, one extra draw falls below or above that median, and the other middle value is
    the nearest of the k draws on that side.
    """

    def draw_uniform(index: int) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(seed, F.lit(index)), 12) + 0.5
        ) / 2.0**52

    k = F.ceil(size / 2)
    radius = F.sqrt(-F.expm1(F.log(draw_uniform(0)) * 2 / (2 * k - 1)))
    median = (1 + radius * F.cos(2 * math.pi * draw_uniform(1))) / 2
    max_uniform = draw_uniform(2) ** (1 / k)
    neighbour = (
        F.when(size % 2 == 1, median)
        .when(draw_uniform(3) < median, median * max_uniform)
        .otherwise(1 - (1 - median) * max_uniform)
    )
    return F.array(median, neighbour)


def bootstrap_median_ci(
    observations: DataFrame,
    alpha: float = ALPHA,
    by: Sequence[str] = TEST_KEY,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute each arm's exact median and a percentile bootstrap interval for the difference.

    Resampling an arm draws random positions in its sorted values, and the resampled median is the
    value at the median position. That position is sampled directly from its exact distribution
    under full resampling, so the cost is one sort instead of one pass per replicate. Draws are
    hashes of the seed and the group, so results are deterministic.
    """
    arm_key = [*by, "variant"]
    values = filter_valid_observations(observations).withColumn(
        "value", F.col("metric_value").cast("double")
    )
    tie_breaks = [name for name in ["user_id"] if name in observations.columns]
    ranked = with_position(
        values.select(*arm_key, "value", *tie_breaks), ["value", *tie_breaks], arm_key
    )

    size = F.col("group_size")
    sampled_positions = F.transform(
        _sample_middle_order_statistics(
            size, F.xxhash64(F.lit(seed), *arm_key, "replicate")
        ),
        lambda fraction: F.least(F.floor(fraction * size), size - 1),
    )
    # Replicate 0 is the original sample.
    observed_positions = F.expr("array((group_size - 1) DIV 2, group_size DIV 2)")
    positions = F.when(F.col("replicate") == 0, observed_positions).otherwise(
        sampled_positions
    )
    replicate_positions = (
        ranked.where("position = 0")
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
        .select(*arm_key, "replicate", F.explode(positions).alias("position"))
    )
    medians = (
        replicate_positions.join(ranked, [*arm_key, "position"])
        .groupBy(*by, "replicate")
        .agg(
            *(
                F.expr(f"avg(value) FILTER (WHERE variant = '{arm}') AS {arm}")
                for arm in ARMS
            )
        )
        .dropna(subset=list(ARMS))
    )
    difference = F.expr("IF(replicate > 0, treatment - control, NULL)")
    return medians.groupBy(*by).agg(
        *(F.min_by(arm, "replicate").alias(f"{arm}_median") for arm in ARMS),
        F.percentile(difference, alpha / 2).alias("ci_lower"),
        F.percentile(difference, 1 - alpha / 2).alias("ci_upper"),
    )
