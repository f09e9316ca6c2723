SELECT strftime(placed_ts, '%Y-%m') AS year_month, count(DISTINCT user_id) AS monthly_active_players
FROM bets
WHERE placed_ts >= '2024-01-01' AND placed_ts < '2024-06-30'
GROUP BY 1
