WITH revenue AS (
    SELECT settled_ts::DATE AS day, currency, stake - coalesce(actual_payout, 0) AS ggr
    FROM bets
    WHERE status IN ('won', 'lost') AND user_id IN (SELECT user_id FROM users)
), totals(relations, row_count, total) AS (
    SELECT ['v_settled_bets'], count(*), sum(ggr) FROM revenue
    UNION ALL
    SELECT ['v_daily_ggr', 'mart_daily_ggr'], count(DISTINCT (day, currency)), sum(ggr) FROM revenue
    UNION ALL
    SELECT ['v_player_activity'], count(DISTINCT (user_id, placed_ts::DATE)), sum(stake) FROM bets
    UNION ALL
    SELECT ['v_rfm', 'mart_player_rfm'], count(DISTINCT [user_id]), sum(stake) FROM bets
    UNION ALL
    SELECT ['v_acquisition_funnel', 'mart_acquisition_funnel'],
           count(DISTINCT registration_ts::DATE),
           count(*) FILTER (user_id IN (SELECT user_id FROM wallet_transactions
                                        WHERE type = 'deposit' AND status = 'completed'))
    FROM users
)
SELECT unnest(relations) AS relation_name, row_count, coalesce(total, 0) AS control_total
FROM totals
