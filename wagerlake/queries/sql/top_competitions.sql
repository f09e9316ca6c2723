WITH chain AS (
    SELECT selection_id, competitions.name AS competition, country_code, sports.name AS sport
    FROM selections
    JOIN markets USING (market_id)
    JOIN sport_events USING (event_id)
    JOIN competitions USING (competition_id)
    JOIN sports USING (sport_id)
)
SELECT sport, competition, country_code,
       count(*) AS bet_count, count(DISTINCT user_id) AS unique_bettors, sum(stake) AS total_staked
FROM bets JOIN bet_selections USING (bet_id) JOIN chain USING (selection_id)
WHERE placed_ts BETWEEN '2024-06-03 00:00:00' AND '2024-07-03 00:00:00'
GROUP BY 1, 2, 3
ORDER BY total_staked DESC, sport, competition, country_code NULLS LAST
LIMIT 20
