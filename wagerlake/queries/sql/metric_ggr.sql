SELECT experiment_id, user_id, variant, 'ggr' AS metric,
       (SELECT coalesce(sum(stake - coalesce(actual_payout, 0)), 0) FROM bets b
        WHERE b.user_id = a.user_id AND b.status IN ('won', 'lost'))
           AS metric_value
FROM experiment_assignments a
