SELECT bet_id, user_id, bet_type, stake, actual_payout,
       coalesce(actual_payout, 0) AS payout, stake - payout AS ggr_contribution,
       bets.status, placed_ts, settled_ts, bets.currency, country_code, vip_tier
FROM bets JOIN users USING (user_id)
WHERE bets.status IN ('won', 'lost')
