WITH revenue AS (
    SELECT settled_ts::DATE AS day, stake, stake - coalesce(actual_payout, 0) AS ggr
    FROM bets
    WHERE status IN ('won', 'lost') AND user_id IN (SELECT user_id FROM users)
      AND day BETWEEN '2024-01-01' AND '2024-06-30'
), all_visits AS (
    SELECT DISTINCT user_id, placed_ts::DATE AS day FROM bets
), visits AS (
    FROM all_visits WHERE day BETWEEN '2024-01-01' AND '2024-06-30'
), monthly_players AS (
    SELECT month(day) AS month, count(DISTINCT user_id) AS players FROM visits GROUP BY 1
), monthly_revenue AS (
    SELECT month(day) AS month, sum(ggr) AS ggr FROM revenue GROUP BY 1
), returns AS (
    SELECT day - first_day AS days
    FROM (SELECT user_id, min(day) AS first_day FROM visits GROUP BY 1)
    JOIN all_visits USING (user_id)
), accounts AS (
    SELECT user_id IN (SELECT user_id FROM wallet_transactions
                       WHERE type = 'deposit' AND status = 'completed') AS deposited,
           user_id IN (SELECT user_id FROM bets) AS played
    FROM users
    WHERE registration_ts::DATE BETWEEN '2024-01-01' AND '2024-06-30'
), ratios(name, part, whole, target) AS (
    SELECT 'ggr_daily', sum(ggr), count(DISTINCT day), NULL FROM revenue
    UNION ALL SELECT 'hold_pct', 100 * sum(ggr), sum(stake), 6 FROM revenue
    UNION ALL SELECT 'dap', count(user_id), count(DISTINCT day), NULL FROM visits
    UNION ALL SELECT 'map', sum(players), count(*), NULL FROM monthly_players
    UNION ALL SELECT 'arpu', sum(ggr), sum(players), NULL
              FROM monthly_revenue JOIN monthly_players USING (month)
    UNION ALL SELECT 'day1_retention', 100 * count_if(days = 1), count_if(days = 0), 30
              FROM returns
    UNION ALL SELECT 'day7_retention', 100 * count_if(days = 7), count_if(days = 0), 20
              FROM returns
    UNION ALL SELECT 'day30_retention', 100 * count_if(days = 30), count_if(days = 0), 12
              FROM returns
    UNION ALL SELECT 'ftd_rate', 100 * count_if(deposited), count(*), 40 FROM accounts
    UNION ALL SELECT 'first_bet_rate', 100 * count(*) FILTER (played), count(*), 75
              FROM accounts WHERE deposited
)
SELECT name, part / nullif(whole, 0) AS value, target::DOUBLE AS target,
       value >= target AS meets_target
FROM ratios
