WITH assignees AS (
    SELECT experiment_id, min_sample_size, variant, assigned_ts::DATE AS assigned,
           (SELECT min(w.created_ts)::DATE FROM wallet_transactions w
            WHERE w.user_id = a.user_id AND type = 'deposit' AND w.status = 'completed'
              AND w.created_ts BETWEEN assigned_ts AND coalesce(end_ts, 'infinity')) AS converted
    FROM experiment_assignments a JOIN experiments USING (experiment_id)
    WHERE variant IN ('control', 'treatment')
), days AS (
    SELECT experiment_id, assigned AS as_of FROM assignees
    UNION
    SELECT experiment_id, converted FROM assignees
), counts AS (
    SELECT experiment_id, as_of, min_sample_size,
           count(*) FILTER (variant = 'control') AS control_n,
           count(*) FILTER (variant = 'treatment') AS treatment_n,
           count(*) FILTER (variant = 'control' AND converted <= as_of) AS control_converted,
           count(*) FILTER (variant = 'treatment' AND converted <= as_of) AS treatment_converted,
           (control_converted + treatment_converted) / count(*) AS pooled
    FROM days JOIN assignees USING (experiment_id)
    WHERE assigned <= as_of
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (min_sample_size, pooled),
       CASE WHEN control_n = 0 OR treatment_n = 0 THEN NULL
            WHEN pooled IN (0, 1) THEN 0
            ELSE (treatment_converted / treatment_n - control_converted / control_n)
                 / sqrt(pooled * (1 - pooled) * (1 / control_n + 1 / treatment_n)) END AS statistic,
       control_n >= min_sample_size AND treatment_n >= min_sample_size AS size_reached
FROM counts
