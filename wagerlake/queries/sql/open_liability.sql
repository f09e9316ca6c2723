WITH open AS (
    FROM bets
    QUALIFY bool_and(status = 'pending') OVER (PARTITION BY bet_id)
        AND row_number() OVER (
            PARTITION BY bet_id ORDER BY potential_payout DESC, stake DESC, currency DESC
        ) = 1
)
SELECT selection_id, currency, market_id, count(*) AS open_bets, sum(stake) AS open_stakes,
       sum(potential_payout) AS potential_payouts,
       rank() OVER (PARTITION BY market_id, currency ORDER BY potential_payouts DESC) AS market_rank
FROM open
JOIN (SELECT DISTINCT bet_id, selection_id FROM bet_selections) USING (bet_id)
JOIN selections USING (selection_id)
WHERE result IS NULL
GROUP BY 1, 2, 3
