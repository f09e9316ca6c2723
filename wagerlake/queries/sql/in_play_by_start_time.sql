WITH chain AS (
    SELECT selection_id, coalesce(actual_start, scheduled_start) AS kick_off, sports.name AS sport
    FROM selections
    JOIN markets USING (market_id)
    JOIN sport_events USING (event_id)
    JOIN competitions USING (competition_id)
    JOIN sports USING (sport_id)
)
SELECT strftime(placed, '%Y-%m') AS yr_month, sport, count(*) AS legs,
       count(*) FILTER (placed >= kick_off) AS in_play_legs,
       100 * in_play_legs / legs AS in_play_pct
FROM (SELECT bet_id, min(placed_ts) AS placed FROM bets GROUP BY 1)
JOIN (SELECT DISTINCT bet_id, selection_id FROM bet_selections) USING (bet_id)
JOIN chain USING (selection_id)
GROUP BY 1, 2
