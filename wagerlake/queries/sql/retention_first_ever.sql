WITH visits AS (
    SELECT DISTINCT user_id, placed_ts::DATE AS day FROM bets
), cohorts AS (
    SELECT user_id, min(day) AS cohort_date
    FROM visits
    GROUP BY 1
    HAVING cohort_date >= '2024-02-01'
)
SELECT cohort_date,
       count(DISTINCT user_id) AS day_0,
       count(*) FILTER (day = cohort_date + 1) AS retained_day_1,
       count(*) FILTER (day = cohort_date + 7) AS retained_day_7,
       count(*) FILTER (day = cohort_date + 30) AS retained_day_30,
       round((100 * retained_day_1 / day_0)::DECIMAL(38, 10), 1)::DOUBLE AS day_1_retention_pct,
       round((100 * retained_day_7 / day_0)::DECIMAL(38, 10), 1)::DOUBLE AS day_7_retention_pct,
       round((100 * retained_day_30 / day_0)::DECIMAL(38, 10), 1)::DOUBLE AS day_30_retention_pct
FROM cohorts JOIN visits USING (user_id)
GROUP BY 1
