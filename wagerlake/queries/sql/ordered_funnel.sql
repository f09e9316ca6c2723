WITH deposited AS (
    SELECT *, (SELECT min(created_ts) FROM wallet_transactions w
               WHERE w.user_id = u.user_id AND created_ts >= registration_ts
                 AND type = 'deposit' AND w.status = 'completed') AS deposit_ts
    FROM users u
), played AS (
    SELECT *, (SELECT min(placed_ts) FROM bets b
               WHERE b.user_id = d.user_id AND placed_ts >= deposit_ts) AS bet_ts
    FROM deposited d
)
SELECT strftime(registration_ts, '%Y-%m') AS reg_month, country_code,
       count(*) AS registrations, count(deposit_ts) AS depositors, count(bet_ts) AS bettors,
       median(epoch(deposit_ts) - epoch(registration_ts)) AS median_seconds_to_deposit,
       median(epoch(bet_ts) - epoch(deposit_ts)) AS median_seconds_to_bet
FROM played
GROUP BY 1, 2
