WITH current_bets AS (
    FROM bets
    QUALIFY row_number() OVER (
        PARTITION BY bet_id
        ORDER BY settled_ts DESC NULLS LAST, status DESC, actual_payout DESC NULLS LAST, stake DESC,
                 placed_ts DESC, user_id DESC NULLS LAST, currency DESC
    ) = 1
), movements(user_id, currency, moved_ts, amount) AS (
    SELECT user_id, currency, coalesce(completed_ts, created_ts),
           if(type = 'withdrawal', -amount, amount)
    FROM (SELECT DISTINCT * FROM wallet_transactions WHERE status = 'completed')
    UNION ALL
    SELECT user_id, currency, placed_ts, -stake FROM current_bets
    UNION ALL
    SELECT user_id, currency, settled_ts, if(status = 'void', stake, coalesce(actual_payout, 0))
    FROM current_bets
)
SELECT user_id, currency, moved_ts::DATE AS balance_date, sum(amount) AS net_change,
       sum(net_change) OVER (PARTITION BY user_id, currency ORDER BY balance_date)
           AS closing_balance
FROM movements
WHERE user_id IS NOT NULL AND moved_ts IS NOT NULL
GROUP BY 1, 2, 3
