WITH visits AS (
    SELECT DISTINCT user_id, placed_ts::DATE AS day FROM bets
), cohorts AS (
    SELECT user_id, min(day) AS cohort_date
    FROM visits
    WHERE day BETWEEN '2024-02-01' AND '2024-06-30'
    GROUP BY 1
)
SELECT cohort_date,
       count(DISTINCT user_id) AS cohort_size,
       count(*) FILTER (day = cohort_date + 1) AS retained_d1,
       count(*) FILTER (day = cohort_date + 7) AS retained_d7,
       count(*) FILTER (day = cohort_date + 30) AS retained_d30,
       round((100 * retained_d1 / cohort_size)::DECIMAL(38, 10), 1)::DOUBLE AS d1_retention_pct,
       round((100 * retained_d7 / cohort_size)::DECIMAL(38, 10), 1)::DOUBLE AS d7_retention_pct,
       round((100 * retained_d30 / cohort_size)::DECIMAL(38, 10), 1)::DOUBLE AS d30_retention_pct
FROM cohorts JOIN visits USING (user_id)
GROUP BY 1
