SELECT strftime(settled_ts, '%Y-%m') AS yr_month,
       grouping(country_code, vip_tier, bet_type) AS rolled_up,
       country_code, vip_tier, bet_type,
       count(*) AS settled_bets,
       count(DISTINCT user_id) AS players,
       sum(stake) AS total_stakes,
       sum(stake - coalesce(actual_payout, 0)) AS ggr
FROM bets JOIN users USING (user_id)
WHERE bets.status IN ('won', 'lost') AND settled_ts IS NOT NULL
GROUP BY yr_month, CUBE (country_code, vip_tier, bet_type)
