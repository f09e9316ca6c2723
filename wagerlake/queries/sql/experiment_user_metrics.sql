SELECT experiment_id, user_id, variant,
       (SELECT least(count(*), 1) FROM wallet_transactions w
        WHERE w.user_id = a.user_id AND type = 'deposit' AND w.status = 'completed')
           AS first_deposit_rate,
       (SELECT count(*) FROM bets b
        WHERE b.user_id = a.user_id)
           AS bet_count,
       (SELECT coalesce(sum(stake - coalesce(actual_payout, 0)), 0) FROM bets b
        WHERE b.user_id = a.user_id AND b.status IN ('won', 'lost'))
           AS ggr,
       (SELECT least(count(*), 1) FROM bets b
        WHERE b.user_id = a.user_id AND bet_type = 'accumulator')
           AS accumulator_bet_rate
FROM experiment_assignments a
