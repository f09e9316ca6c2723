WITH players AS (
    SELECT sum(stake - coalesce(actual_payout, 0)) AS earned,
           ntile(100) OVER (ORDER BY earned DESC, user_id) AS value_percentile
    FROM bets
    WHERE status IN ('won', 'lost') AND user_id IN (SELECT user_id FROM users)
    GROUP BY user_id
)
SELECT value_percentile, count(*) AS players, sum(earned) AS ggr, min(earned) AS lowest_player_ggr,
       100 * sum(ggr) OVER (ORDER BY value_percentile) / nullif(sum(ggr) OVER (), 0)
           AS cumulative_share_pct
FROM players
GROUP BY 1
