WITH observations AS (
    SELECT experiment_id, variant, 'first_deposit_rate' AS metric,
           EXISTS (FROM wallet_transactions w WHERE w.user_id = a.user_id
                   AND type = 'deposit' AND status = 'completed')::INT AS value
    FROM experiment_assignments a
    UNION ALL
    SELECT experiment_id, variant, 'accumulator_bet_rate',
           EXISTS (FROM bets b WHERE b.user_id = a.user_id AND bet_type = 'accumulator')::INT
    FROM experiment_assignments a
), arms AS (
    SELECT experiment_id, metric, avg(value) AS pooled,
           count(*) FILTER (variant = 'control') AS control_n,
           count(*) FILTER (variant = 'treatment') AS treatment_n,
           avg(value) FILTER (variant = 'control') AS c,
           avg(value) FILTER (variant = 'treatment') AS t,
           sqrt(pooled * (1 - pooled) * (1 / control_n + 1 / treatment_n)) AS error,
           if(error = 0, 0, (t - c) / error) AS statistic
    FROM observations
    WHERE variant IN ('control', 'treatment')
    GROUP BY 1, 2
    HAVING control_n > 0 AND treatment_n > 0
), tests AS (
    SELECT *,
           1.959963984540054 * sqrt(c * (1 - c) / control_n + t * (1 - t) / treatment_n) AS margin,
           -- Both normal tails, by the midpoint rule over ten standard deviations.
           sqrt(2 / pi()) / 5000 * list_sum(list_transform(
               range(50000), lambda i: exp(-pow(abs(statistic) + (i + 0.5) / 5000, 2) / 2)
           )) AS p
    FROM arms
)
SELECT experiment_id, metric, control_n, treatment_n, c AS control_mean, t AS treatment_mean,
       if(c = 0, 0, 100 * (t - c) / c) AS relative_lift, statistic, round(p, 4) AS p_value,
       p < 0.05 AS is_significant, t - c - margin AS ci_lower, t - c + margin AS ci_upper
FROM tests
