SELECT experiment_id, name, metric, status, start_ts, end_ts, min_sample_size,
       count(id) AS total_assignments
FROM experiments LEFT JOIN experiment_assignments USING (experiment_id)
GROUP BY ALL
