SELECT activity_date, count(user_id) AS dap
FROM (SELECT DISTINCT placed_ts::DATE AS activity_date, user_id FROM bets)
WHERE activity_date BETWEEN '2024-01-01' AND '2024-06-30'
GROUP BY 1
