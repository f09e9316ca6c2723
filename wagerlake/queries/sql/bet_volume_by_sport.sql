WITH chain AS (
    SELECT selection_id, sports.name AS sport
    FROM selections
    JOIN markets USING (market_id)
    JOIN sport_events USING (event_id)
    JOIN competitions USING (competition_id)
    JOIN sports USING (sport_id)
)
SELECT placed_ts::DATE AS bet_date, sport, bet_type,
       count(*) AS bet_count, count(DISTINCT user_id) AS unique_bettors, sum(stake) AS total_stakes,
       round((total_stakes / bet_count)::DECIMAL(38, 10), 2)::DOUBLE AS avg_stake,
       max(stake) AS max_stake
FROM bets JOIN bet_selections USING (bet_id) JOIN chain USING (selection_id)
WHERE placed_ts >= '2024-01-01' AND placed_ts < '2024-06-30'
GROUP BY 1, 2, 3
