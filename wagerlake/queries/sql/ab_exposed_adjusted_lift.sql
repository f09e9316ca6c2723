WITH assignees AS (
    SELECT experiment_id, variant,
           coalesce(sum(stake) FILTER (
               placed_ts >= assigned_ts - INTERVAL 28 DAY AND placed_ts < assigned_ts
           ), 0) AS x,
           coalesce(sum(stake) FILTER (
               placed_ts BETWEEN assigned_ts AND coalesce(end_ts, 'infinity')
           ), 0) AS y
    FROM experiment_assignments
    JOIN experiments USING (experiment_id)
    LEFT JOIN bets USING (user_id)
    WHERE variant IN ('control', 'treatment')
    GROUP BY experiment_id, variant, id
), slopes AS (
    SELECT experiment_id, if(min(x) = max(x), 0, covar_samp(x, y) / var_samp(x)) AS theta
    FROM assignees
    GROUP BY 1
), arms AS (
    SELECT experiment_id, variant, theta, count(*) AS n,
           avg(y) AS raw_mean, var_samp(y) / n AS raw_variance,
           avg(y - theta * x) AS adjusted_mean, var_samp(y - theta * x) / n AS adjusted_variance
    FROM assignees JOIN slopes USING (experiment_id)
    GROUP BY 1, 2, 3
    HAVING n >= 2
)
SELECT experiment_id, c.n AS control_n, t.n AS treatment_n, c.theta,
       t.raw_mean - c.raw_mean AS raw_difference,
       sqrt(t.raw_variance + c.raw_variance) AS raw_se,
       t.adjusted_mean - c.adjusted_mean AS adjusted_difference,
       sqrt(t.adjusted_variance + c.adjusted_variance) AS adjusted_se
FROM arms c JOIN arms t USING (experiment_id)
WHERE c.variant = 'control' AND t.variant = 'treatment'
