WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', placed_ts) AS month
    FROM bets
    WHERE user_id IS NOT NULL
), expected AS (
    SELECT user_id, month + INTERVAL 1 MONTH AS month FROM active
)
SELECT strftime(month, '%Y-%m') AS yr_month,
       count(active.user_id) AS active_players,
       count(expected.user_id) AS prev_month_active,
       count(*) - active_players AS churned_players,
       round((100 * churned_players / prev_month_active)::DECIMAL(38, 10), 1)::DOUBLE
           AS churn_rate_pct
FROM expected FULL JOIN active USING (user_id, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY 1
HAVING prev_month_active > 0
