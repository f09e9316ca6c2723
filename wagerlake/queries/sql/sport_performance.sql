WITH chain AS (
    SELECT selection_id, event_id, sports.name AS sport
    FROM selections
    JOIN markets USING (market_id)
    JOIN sport_events USING (event_id)
    JOIN competitions USING (competition_id)
    JOIN sports USING (sport_id)
)
SELECT sport, count(DISTINCT event_id) AS events, count(*) AS bets, sum(stake) AS total_staked,
       sum(stake - coalesce(actual_payout, 0)) AS ggr,
       round((100 * ggr / nullif(total_staked, 0))::DECIMAL(38, 10), 2)::DOUBLE AS hold_pct,
       round((avg(stake))::DECIMAL(38, 10), 2)::DOUBLE AS avg_stake
FROM bets JOIN bet_selections USING (bet_id) JOIN chain USING (selection_id)
WHERE status IN ('won', 'lost')
  AND settled_ts BETWEEN '2024-06-03 00:00:00' AND '2024-07-03 00:00:00'
GROUP BY 1
