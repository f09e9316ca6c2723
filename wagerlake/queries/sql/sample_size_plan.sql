WITH baselines AS (
    SELECT country_code,
           avg((user_id IN (SELECT user_id FROM wallet_transactions
                            WHERE type = 'deposit' AND status = 'completed'))::INT) AS a
    FROM users
    GROUP BY 1
), quantiles AS (
    -- Approximation 26.2.23 in Abramowitz and Stegun.
    SELECT q, sqrt(-2 * ln(1 - q)) AS t,
           t - (2.515517 + 0.802853 * t + 0.010328 * t ^ 2)
               / (1 + 1.432788 * t + 0.189269 * t ^ 2 + 0.001308 * t ^ 3) AS z
    FROM unnest([0.70, 0.80, 0.90, 0.975]) AS levels(q)
), lifts AS (
    SELECT *, unnest([0.05, 0.10, 0.20]) AS min_detectable FROM baselines
), designs AS (
    SELECT *, a * (1 + min_detectable) AS b, (a + b) / 2 AS m, unnest([0.70, 0.80, 0.90]) AS power
    FROM lifts
)
SELECT country_code, min_detectable, power, a AS baseline_rate,
       CASE WHEN a > 0 AND round(b, 14) < 1 THEN ceil(
           ((SELECT z FROM quantiles WHERE q = 0.975) * sqrt(2 * m * (1 - m))
            + z * sqrt(a * (1 - a) + b * (1 - b))) ^ 2 / (b - a) ^ 2
       )::BIGINT END AS required_n
FROM designs JOIN quantiles ON power = q
