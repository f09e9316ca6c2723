WITH reports AS (
    SELECT 'player_ltv' AS report, users.user_id,
           sum(stake - coalesce(actual_payout, 0)) AS sort_value
    FROM users LEFT JOIN bets ON bets.user_id = users.user_id AND bets.status IN ('won', 'lost')
    GROUP BY users.user_id
    UNION ALL
    SELECT 'rfm_segments', user_id,
           ntile(5) OVER (ORDER BY max(placed_ts)::DATE DESC, user_id NULLS LAST)
           + ntile(5) OVER (ORDER BY count(*) DESC, user_id NULLS LAST)
           + ntile(5) OVER (ORDER BY sum(stake) DESC, user_id NULLS LAST)
    FROM bets
    WHERE placed_ts BETWEEN TIMESTAMP '2024-04-04' AND TIMESTAMP '2024-07-03'
    GROUP BY user_id
)
SELECT report,
       row_number() OVER (
           PARTITION BY report ORDER BY sort_value DESC NULLS LAST, user_id NULLS LAST) AS position,
       user_id, sort_value
FROM reports
