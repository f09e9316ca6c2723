WITH recent AS (
    SELECT bet_id, stake FROM bets
    WHERE placed_ts BETWEEN '2024-06-03 00:00:00' AND '2024-07-03 00:00:00'
), categories AS (
    SELECT if(sport_events.status = 'live', 'in_play', 'prematch') AS bet_category,
           count(*) AS bets, sum(stake) AS total_staked,
           100 * total_staked / (SELECT nullif(sum(stake), 0) FROM recent) AS share
    FROM recent
    JOIN bet_selections USING (bet_id)
    JOIN selections USING (selection_id)
    JOIN markets USING (market_id)
    JOIN sport_events USING (event_id)
    GROUP BY 1
)
SELECT * EXCLUDE (share), round(share::DECIMAL(38, 10), 1)::DOUBLE AS pct_of_total_stakes
FROM categories
