WITH observations AS (
    SELECT experiment_id, country_code, variant,
           EXISTS (FROM bets b WHERE b.user_id = a.user_id AND bet_type = 'accumulator')::INT
               AS value
    FROM experiment_assignments a JOIN users USING (user_id)
    WHERE variant IN ('control', 'treatment')
), arms AS (
    SELECT experiment_id, country_code, avg(value) AS pooled,
           count(*) FILTER (variant = 'control') AS control_n,
           count(*) FILTER (variant = 'treatment') AS treatment_n,
           avg(value) FILTER (variant = 'control') AS control_rate,
           avg(value) FILTER (variant = 'treatment') AS treatment_rate,
           sqrt(pooled * (1 - pooled) * (1 / control_n + 1 / treatment_n)) AS error,
           if(error = 0, 0, (treatment_rate - control_rate) / error) AS statistic
    FROM observations
    GROUP BY 1, 2
    HAVING control_n > 0 AND treatment_n > 0
), tests AS (
    SELECT *,
           count(*) OVER (PARTITION BY experiment_id) AS k,
           row_number() OVER (PARTITION BY experiment_id ORDER BY abs(statistic) DESC) AS place,
           -- Both normal tails, by the midpoint rule over ten standard deviations.
           sqrt(2 / pi()) / 5000 * list_sum(list_transform(
               range(50000), lambda i: exp(-pow(abs(statistic) + (i + 0.5) / 5000, 2) / 2)
           )) AS p
    FROM arms
)
SELECT experiment_id, country_code, control_n, treatment_n, control_rate, treatment_rate, statistic,
       round(p, 4) AS p_value,
       round(min(p * k / place) OVER (PARTITION BY experiment_id ORDER BY place DESC), 4) AS q_value
FROM tests
