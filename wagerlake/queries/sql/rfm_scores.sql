WITH players AS (
    SELECT user_id, max(placed_ts)::DATE AS last_bet_date, count(*) AS frequency,
           sum(stake) AS monetary
    FROM bets
    GROUP BY 1
), scores AS (
    SELECT *,
           ntile(5) OVER (ORDER BY last_bet_date DESC, user_id NULLS LAST) AS r,
           ntile(5) OVER (ORDER BY frequency DESC, user_id NULLS LAST) AS f,
           ntile(5) OVER (ORDER BY monetary DESC, user_id NULLS LAST) AS m
    FROM players
)
SELECT user_id, last_bet_date, frequency, monetary, r AS r_score, f AS f_score, m AS m_score
FROM scores
