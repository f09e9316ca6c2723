WITH revenue AS (
    SELECT settled_ts::DATE AS day, stake - coalesce(actual_payout, 0) AS ggr
    FROM bets
    WHERE status IN ('won', 'lost') AND user_id IN (SELECT user_id FROM users)
      AND day BETWEEN '2024-04-01' AND '2024-06-30'
), visits AS (
    SELECT DISTINCT user_id, placed_ts::DATE AS day FROM bets WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(day) AS cohort FROM visits
    WHERE day BETWEEN '2024-05-01' AND '2024-06-30'
    GROUP BY 1
), retention AS (
    SELECT cohort, 100 * count(*) FILTER (day = cohort + 1) / count(DISTINCT user_id) AS rate
    FROM cohorts JOIN visits USING (user_id)
    GROUP BY 1
    ORDER BY 1 DESC
    LIMIT 10
), players AS (
    SELECT strftime(day, '%Y-%m') AS month, count(DISTINCT user_id) AS players FROM visits
    WHERE day BETWEEN '2024-04-01' AND '2024-06-30'
    GROUP BY 1
)
SELECT 'ggr' AS section, 'total' AS item, coalesce(sum(ggr), 0)::DOUBLE AS value
FROM revenue WHERE day >= '2024-06-23'
UNION ALL
SELECT 'retention', cohort::VARCHAR, round(rate::DECIMAL(38, 10), 1)::DOUBLE FROM retention
UNION ALL
SELECT 'arpu', month, round((sum(ggr) / players)::DECIMAL(38, 10), 2)::DOUBLE
FROM revenue JOIN players ON strftime(day, '%Y-%m') = month
GROUP BY month, players
UNION ALL
SELECT 'rfm', 'players', count(*) FROM (SELECT DISTINCT user_id FROM bets)
