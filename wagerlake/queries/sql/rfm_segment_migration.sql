-- The CASE lists the marketing segments; a player belongs to the first whose rule holds.
WITH scores AS (
    SELECT user_id, quarter(placed_ts) AS q,
           6 - ntile(5) OVER (PARTITION BY q ORDER BY max(placed_ts)::DATE DESC, user_id) AS r,
           6 - ntile(5) OVER (PARTITION BY q ORDER BY count(*) DESC, user_id) AS f,
           6 - ntile(5) OVER (PARTITION BY q ORDER BY sum(stake) DESC, user_id) AS m
    FROM bets
    WHERE user_id IS NOT NULL AND placed_ts::DATE BETWEEN '2024-01-01' AND '2024-06-30'
    GROUP BY 1, 2
), segments AS (
    SELECT user_id, q,
           CASE WHEN r + f + m >= 13 THEN 'Champions'
                WHEN r + f + m >= 10 THEN 'Loyal Players'
                WHEN r >= 4 AND f >= 3 THEN 'Potential Loyalists'
                WHEN r >= 4 THEN 'New Players'
                WHEN r <= 2 AND f >= 4 THEN 'At Risk'
                WHEN r <= 2 AND f <= 2 THEN 'Churned'
                ELSE 'Occasional' END AS segment
    FROM scores
)
SELECT coalesce(earlier.segment, 'Inactive') AS from_segment,
       coalesce(later.segment, 'Inactive') AS to_segment,
       count(*) AS players,
       players / sum(players) OVER (PARTITION BY from_segment) AS share_of_from
FROM (FROM segments WHERE q = 1) earlier FULL JOIN (FROM segments WHERE q = 2) later USING (user_id)
GROUP BY 1, 2
