WITH outcomes AS (
    SELECT bet_id, count(*) AS legs,
           legs - count(*) FILTER (result IN ('win', 'lose', 'void')) AS undecided_legs,
           CASE WHEN bool_or(result = 'lose') THEN 'lost'
                WHEN undecided_legs > 0 THEN 'pending'
                WHEN bool_and(result = 'void') THEN 'void'
                ELSE 'won' END AS expected_status
    FROM (SELECT DISTINCT bet_id, selection_id FROM bet_selections)
    LEFT JOIN selections USING (selection_id)
    GROUP BY 1
)
SELECT DISTINCT bet_id, status, expected_status, legs, undecided_legs
FROM bets JOIN outcomes USING (bet_id)
WHERE bet_type IN ('single', 'accumulator')
  AND status IN ('pending', 'won', 'lost', 'void')
  AND status != expected_status
