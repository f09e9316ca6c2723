WITH current_bets AS (
    SELECT currency, status, stake, stake - coalesce(actual_payout, 0) AS margin,
           strftime(placed_ts, '%Y-%m') AS placed,
           CASE WHEN settled_ts IS NOT NULL AND status IN ('won', 'lost', 'void', 'cashed_out')
                THEN strftime(greatest(placed_ts, settled_ts), '%Y-%m') END AS closed
    FROM bets
    QUALIFY row_number() OVER (
        PARTITION BY bet_id
        ORDER BY settled_ts DESC NULLS LAST, status DESC, actual_payout DESC NULLS LAST,
                 stake DESC, placed_ts DESC, currency DESC) = 1
), entries AS (
    SELECT * FROM current_bets
    UNION ALL BY NAME
    SELECT DISTINCT transaction_id, currency, amount AS bonus,
           strftime(coalesce(completed_ts, created_ts), '%Y-%m') AS closed
    FROM wallet_transactions WHERE type = 'bonus' AND status = 'completed'
), months AS (
    SELECT yr_month, currency,
           coalesce(sum(stake) FILTER (placed = yr_month), 0) AS stakes_taken,
           coalesce(sum(stake) FILTER (closed = yr_month), 0) AS stakes_closed,
           coalesce(sum(stake) FILTER (placed <= yr_month AND (closed <= yr_month) IS NOT TRUE), 0) AS open_stakes,
           coalesce(sum(margin) FILTER (closed = yr_month AND status IN ('won', 'lost')), 0) AS ggr,
           coalesce(sum(margin) FILTER (closed = yr_month AND status = 'cashed_out'), 0) AS cashout_margin,
           coalesce(sum(bonus) FILTER (closed = yr_month), 0) AS bonuses
    FROM (SELECT *, '2024-0' || unnest(range(1, 7)) AS yr_month FROM entries)
    GROUP BY yr_month, currency
)
SELECT *, ggr + cashout_margin - bonuses AS net_revenue FROM months
