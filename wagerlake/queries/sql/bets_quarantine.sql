WITH checked AS (
    SELECT bet_id, user_id, stake, actual_payout, status, settled_ts, concat_ws(',',
        if(user_id IS NULL, 'no_null_user_ids', NULL),
        if(user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users), 'no_orphan_bets', NULL),
        if(stake <= 0, 'no_negative_stakes', NULL),
        if(settled_ts > '2024-07-03', 'no_future_settled_dates', NULL),
        if(status = 'won' AND coalesce(actual_payout, 0) <= 0
           OR status = 'lost' AND actual_payout > 0, 'stake_vs_payout_consistency', NULL),
        if(count(*) OVER (PARTITION BY bet_id) > 1, 'no_duplicate_bets', NULL)
    ) AS failed_checks
    FROM bets
)
SELECT * FROM checked WHERE failed_checks != ''
