WITH run_dates AS (
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days(day)
), players AS (
    SELECT placed_ts::DATE AS day, count(DISTINCT user_id) AS dap FROM bets GROUP BY 1
), windows AS (
    SELECT as_of, sum(stake) AS stakes, sum(stake - coalesce(actual_payout, 0)) AS ggr,
           (SELECT avg(dap) FROM players WHERE day BETWEEN as_of - 30 AND as_of) AS dap
    FROM run_dates JOIN bets ON settled_ts::DATE BETWEEN as_of - 30 AND as_of
    WHERE status IN ('won', 'lost') AND user_id IN (SELECT user_id FROM users)
    GROUP BY 1
)
SELECT as_of, ggr AS ggr_30d,
       round_even((coalesce(100 * ggr / nullif(stakes, 0), 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS hold_pct,
       round_even(coalesce(dap, 0), 0)::BIGINT AS avg_dap
FROM windows
