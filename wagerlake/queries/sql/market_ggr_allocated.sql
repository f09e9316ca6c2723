WITH chain AS (
    SELECT selection_id, market_type FROM selections JOIN markets USING (market_id)
), legs AS (
    SELECT *, count(*) OVER (PARTITION BY bet_id) AS parts
    FROM (SELECT DISTINCT bet_id, selection_id FROM bet_selections)
)
SELECT strftime(settled_ts, '%Y-%m') AS yr_month, currency, market_type,
       sum(1 / coalesce(parts, 1)) AS bet_shares,
       sum(stake / coalesce(parts, 1)) AS stakes,
       sum((stake - coalesce(actual_payout, 0)) / coalesce(parts, 1)) AS ggr
FROM bets LEFT JOIN legs USING (bet_id) LEFT JOIN chain USING (selection_id)
WHERE status IN ('won', 'lost') AND settled_ts IS NOT NULL
GROUP BY 1, 2, 3
