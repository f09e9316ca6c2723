WITH chain AS (
    SELECT selection_id, sports.name AS sport
    FROM selections
    JOIN markets USING (market_id)
    JOIN sport_events USING (event_id)
    JOIN competitions USING (competition_id)
    JOIN sports USING (sport_id)
), activity AS (
    SELECT user_id, count(*) AS bets, count(DISTINCT placed_ts::DATE) AS days,
           max(placed_ts)::DATE AS last_bet_date,
           sum(stake - coalesce(actual_payout, 0)) FILTER (status IN ('won', 'lost')) AS ggr
    FROM bets
    GROUP BY 1
), payments AS (
    SELECT user_id,
           sum(amount) FILTER (type = 'deposit') AS paid_in,
           sum(amount) FILTER (type = 'withdrawal') AS paid_out
    FROM (SELECT DISTINCT * FROM wallet_transactions WHERE status = 'completed')
    GROUP BY 1
), favourites AS (
    SELECT user_id, sport
    FROM bets JOIN bet_selections USING (bet_id) JOIN chain USING (selection_id)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY count(DISTINCT (bet_id, selection_id)) DESC, sport
    ) = 1
)
SELECT user_id, coalesce(bets, 0) AS bets_placed, coalesce(days, 0) AS active_days, last_bet_date,
       coalesce(ggr, 0) AS lifetime_ggr, coalesce(paid_in, 0) AS deposited,
       coalesce(paid_out, 0) AS withdrawn, sport AS favourite_sport
FROM users
LEFT JOIN activity USING (user_id)
LEFT JOIN payments USING (user_id)
LEFT JOIN favourites USING (user_id)
