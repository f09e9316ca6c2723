WITH revenue AS (
    SELECT strftime(settled_ts, '%Y-%m') AS yr_month,
           sum(stake - coalesce(actual_payout, 0)) AS total_ggr
    FROM bets
    WHERE status IN ('won', 'lost')
      AND user_id IN (SELECT user_id FROM users)
      AND settled_ts::DATE BETWEEN '2024-01-01' AND '2024-06-30'
    GROUP BY 1
), players AS (
    SELECT strftime(placed_ts, '%Y-%m') AS yr_month, count(DISTINCT user_id) AS active_players
    FROM bets
    WHERE placed_ts::DATE BETWEEN '2024-01-01' AND '2024-06-30'
    GROUP BY 1
)
SELECT yr_month, active_players, total_ggr,
       round((total_ggr / nullif(active_players, 0))::DECIMAL(38, 10), 2)::DOUBLE AS arpu
FROM revenue JOIN players USING (yr_month)
