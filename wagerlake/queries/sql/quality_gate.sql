WITH unbalanced AS (
    SELECT experiment_id
    FROM experiment_assignments
    GROUP BY 1
    HAVING 5 * count(*) FILTER (variant = 'control') NOT BETWEEN 2 * count(*) AND 3 * count(*)
), checks(check_name, violations, meaning) AS (
    SELECT 'no_null_user_ids', count(*) - count(user_id), 'bets without a user'
    FROM bets
    UNION ALL
    SELECT 'no_orphan_bets', count(*), 'bets whose user has no account'
    FROM bets ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'no_negative_stakes', count(*), 'bets with a stake of zero or less'
    FROM bets WHERE stake <= 0
    UNION ALL
    SELECT 'no_future_settled_dates', count(*), 'bets settled in the future'
    FROM bets WHERE settled_ts > '2024-07-03'
    UNION ALL
    SELECT 'stake_vs_payout_consistency', count(*), 'bets whose payout contradicts their status'
    FROM bets
    WHERE status IN ('won', 'lost') AND (status = 'won') != (coalesce(actual_payout, 0) > 0)
    UNION ALL
    SELECT 'no_duplicate_bets', count(*) - count(DISTINCT bet_id),
           'surplus rows of repeated bet ids'
    FROM bets
    UNION ALL
    SELECT 'selection_odds_range', count(*), 'selections priced below 1 or above 1000'
    FROM selections WHERE odds NOT BETWEEN 1 AND 1000
    UNION ALL
    SELECT 'experiment_variant_balance', count(*),
           concat_ws(': ', 'experiments with unbalanced arms',
                     string_agg(experiment_id, ', ' ORDER BY experiment_id))
    FROM unbalanced
)
SELECT check_name, violations = 0 AS passed, violations, violations || ' ' || meaning AS details
FROM checks
