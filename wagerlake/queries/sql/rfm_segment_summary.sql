-- The CASE lists the marketing segments; a player belongs to the first whose rule holds.
WITH players AS (
    SELECT user_id, max(placed_ts)::DATE AS last_bet_date, count(*) AS frequency,
           sum(stake) AS monetary
    FROM bets
    WHERE placed_ts BETWEEN '2024-04-04 00:00:00' AND '2024-07-03 00:00:00'
    GROUP BY 1
), scores AS (
    SELECT *,
           ntile(5) OVER (ORDER BY last_bet_date DESC, user_id NULLS LAST) AS r,
           ntile(5) OVER (ORDER BY frequency DESC, user_id NULLS LAST) AS f,
           ntile(5) OVER (ORDER BY monetary DESC, user_id NULLS LAST) AS m
    FROM players
)
SELECT CASE WHEN r + f + m >= 13 THEN 'Champions'
            WHEN r + f + m >= 10 THEN 'Loyal Players'
            WHEN r >= 4 AND f >= 3 THEN 'Potential Loyalists'
            WHEN r >= 4 THEN 'New Players'
            WHEN r <= 2 AND f >= 4 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Churned'
            ELSE 'Occasional' END AS segment,
       count(*) AS player_count,
       round((avg(DATE '2024-07-03' - last_bet_date))::DECIMAL(38, 10), 1)::DOUBLE
           AS avg_recency_days,
       round((avg(frequency))::DECIMAL(38, 10), 1)::DOUBLE AS avg_bets,
       round((avg(monetary))::DECIMAL(38, 10), 2)::DOUBLE AS avg_spend,
       sum(monetary) AS total_spend,
       round((100 * total_spend / nullif(sum(total_spend) OVER (), 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS pct_revenue
FROM scores
GROUP BY 1
