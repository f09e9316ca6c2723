WITH legs AS (
    SELECT odds_at_place AS price, 100 / nullif(price, 0) AS implied,
           if(result = 'win', 100, 0) AS won
    FROM bet_selections JOIN selections USING (selection_id)
    WHERE result IS NOT NULL
), brackets(lowest, odds_bracket) AS (
    -- The lowest price of each bracket, and its label.
    VALUES (-100000, '< 1.50 (heavy fav)'), (1.5, '1.50 – 1.99'), (2, '2.00 – 2.99'),
           (3, '3.00 – 4.99'), (5, '5.00 – 9.99'), (10, '10.00+')
)
SELECT odds_bracket, count(*) AS selections,
       round((avg(implied))::DECIMAL(38, 10), 1)::DOUBLE AS implied_prob_pct,
       round((avg(won))::DECIMAL(38, 10), 1)::DOUBLE AS actual_win_pct,
       round((avg(won) - avg(implied))::DECIMAL(38, 10), 2)::DOUBLE AS calibration_delta
FROM legs ASOF JOIN brackets ON price >= lowest
GROUP BY 1
