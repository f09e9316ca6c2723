WITH members AS (
    SELECT user_id, date_trunc('month', registration_ts) AS cohort
    FROM users
    WHERE registration_ts::DATE BETWEEN '2023-12-01' AND '2024-06-30'
), ages AS (
    SELECT cohort, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, DATE '2024-06-01'))) AS age_months
    FROM (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY 1)
), revenue AS (
    SELECT cohort, date_diff('month', cohort, settled_ts) AS age_months,
           sum(stake - coalesce(actual_payout, 0)) AS earned
    FROM members JOIN bets USING (user_id)
    WHERE status IN ('won', 'lost')
    GROUP BY 1, 2
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, age_months, cohort_size,
       coalesce(earned, 0) AS ggr,
       sum(ggr) OVER (PARTITION BY cohort ORDER BY age_months) AS cumulative_ggr,
       cumulative_ggr / cohort_size AS ltv
FROM ages LEFT JOIN revenue USING (cohort, age_months)
