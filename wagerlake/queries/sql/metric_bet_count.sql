SELECT experiment_id, user_id, variant, 'bet_count' AS metric,
       (SELECT count(*) FROM bets b
        WHERE b.user_id = a.user_id)
           AS metric_value
FROM experiment_assignments a
