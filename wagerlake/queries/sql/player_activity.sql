SELECT user_id, placed_ts::DATE AS activity_date,
       count(*) AS bets_placed, sum(stake) AS total_staked
FROM bets
GROUP BY 1, 2
