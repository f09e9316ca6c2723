SELECT experiment_id, variant, count(*) AS n, n / sum(n) OVER (PARTITION BY experiment_id) AS share
FROM experiment_assignments
GROUP BY 1, 2
