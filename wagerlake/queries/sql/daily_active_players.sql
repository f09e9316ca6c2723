SELECT placed_ts::DATE AS activity_date, count(DISTINCT user_id) AS daily_active_players
FROM bets
WHERE placed_ts >= '2024-01-01' AND placed_ts < '2024-06-30'
GROUP BY 1
