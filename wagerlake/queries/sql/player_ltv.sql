SELECT user_id, username, country_code, vip_tier, registration_ts,
       DATE '2024-07-03' - registration_ts::DATE AS days_active,
       count(bet_id) AS total_bets,
       sum(stake) AS total_staked,
       sum(stake - coalesce(actual_payout, 0)) AS lifetime_ggr,
       round((lifetime_ggr / nullif(days_active, 0))::DECIMAL(38, 10), 2)::DOUBLE AS daily_ggr_rate
FROM users LEFT JOIN (FROM bets WHERE status IN ('won', 'lost')) USING (user_id)
GROUP BY 1, 2, 3, 4, 5, 6
