SELECT experiment_id, user_id, variant, 'first_deposit_rate' AS metric,
       (SELECT least(count(*), 1) FROM wallet_transactions w
        WHERE w.user_id = a.user_id AND type = 'deposit' AND w.status = 'completed')
           AS metric_value
FROM experiment_assignments a
