SELECT market_type, count(DISTINCT market_id) AS markets_offered, count(*) AS selections,
       round((avg(100 / nullif(odds, 0)))::DECIMAL(38, 10), 2)::DOUBLE AS avg_implied_prob_pct,
       round((avg(100 / nullif(odds, 0)) - 100 / count(*))::DECIMAL(38, 10), 2)::DOUBLE
           AS theoretical_margin_pct
FROM selections JOIN markets USING (market_id)
GROUP BY 1
