WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', placed_ts) AS month FROM bets
), booked AS (
    SELECT user_id, lead(month) OVER (PARTITION BY user_id ORDER BY month) AS following,
           user_id IS NOT NULL AND following = month + INTERVAL 1 MONTH AS returned
    FROM months
)
SELECT strftime(if(returned, following, NULL), '%Y-%m') AS yr_month,
       count(*) FILTER (returned) AS active_players,
       count(DISTINCT user_id) AS prev_month_active,
       prev_month_active - active_players AS churned_players,
       100 * churned_players / nullif(prev_month_active, 0) AS churn_rate_pct
FROM booked
GROUP BY 1
