WITH calendar AS (
    SELECT day::DATE AS activity_date
    FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days(day)
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (placed_ts::DATE = activity_date) AS dap,
       count(DISTINCT user_id) FILTER (placed_ts::DATE >= activity_date - 6) AS players_7d,
       count(DISTINCT user_id) AS players_30d,
       dap / nullif(players_30d, 0) AS stickiness
FROM calendar LEFT JOIN bets ON placed_ts::DATE BETWEEN activity_date - 29 AND activity_date
GROUP BY 1
