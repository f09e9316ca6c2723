SELECT yearweek(placed_ts) AS iso_year_week, min(placed_ts)::DATE AS week_start,
       count(DISTINCT user_id) AS weekly_active_players
FROM bets
WHERE placed_ts >= '2024-01-01' AND placed_ts < '2024-06-30'
GROUP BY 1
