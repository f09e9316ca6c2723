WITH chain AS (
    SELECT selection_id, market_type FROM selections JOIN markets USING (market_id)
)
SELECT market_type, count(*) AS settled_bets, sum(stake) AS total_staked,
       sum(stake - coalesce(actual_payout, 0)) AS ggr,
       round((100 * ggr / nullif(total_staked, 0))::DECIMAL(38, 10), 2)::DOUBLE AS actual_hold_pct,
       round((avg(if(status = 'won', 100, 0)))::DECIMAL(38, 10), 1)::DOUBLE AS win_rate_pct
FROM bets JOIN bet_selections USING (bet_id) JOIN chain USING (selection_id)
WHERE status IN ('won', 'lost') AND settled_ts >= '2024-01-01'
GROUP BY 1
