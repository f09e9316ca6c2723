WITH priced AS (
    SELECT market_id, sum(1 / odds) - 1 AS overround
    FROM selections
    GROUP BY 1
    HAVING count(*) >= 2 AND min(odds) >= 1 AND max(odds) <= 1000
), sole_legs AS (
    SELECT bet_id, any_value(selection_id) AS selection_id
    FROM bet_selections
    GROUP BY 1
    HAVING count(DISTINCT selection_id) = 1
), singles AS (
    SELECT market_id, sum(stake) AS stakes, sum(stake - coalesce(actual_payout, 0)) AS ggr
    FROM bets JOIN sole_legs USING (bet_id) JOIN selections USING (selection_id)
    WHERE bet_type = 'single' AND status IN ('won', 'lost')
    GROUP BY 1
)
SELECT market_type, count(*) AS priced_markets, 100 * avg(overround) AS avg_overround_pct,
       coalesce(sum(stakes), 0) AS single_stakes,
       100 * sum(ggr) / nullif(single_stakes, 0) AS single_hold_pct
FROM priced JOIN markets USING (market_id) LEFT JOIN singles USING (market_id)
GROUP BY 1
