SELECT experiment_id, user_id, variant, 'accumulator_bet_rate' AS metric,
       (SELECT least(count(*), 1) FROM bets b
        WHERE b.user_id = a.user_id AND bet_type = 'accumulator')
           AS metric_value
FROM experiment_assignments a
