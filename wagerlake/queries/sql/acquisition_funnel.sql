SELECT registration_ts::DATE AS reg_date,
       count(*) AS registrations,
       count(*) FILTER (user_id IN (SELECT user_id FROM wallet_transactions
                                    WHERE type = 'deposit' AND status = 'completed'))
           AS first_depositors,
       count(*) FILTER (user_id IN (SELECT user_id FROM bets)) AS first_bettors
FROM users
WHERE reg_date BETWEEN '2024-01-01' AND '2024-06-30'
GROUP BY 1
