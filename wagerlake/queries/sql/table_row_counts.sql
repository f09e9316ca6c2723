SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'sports', count(*) FROM sports
UNION ALL SELECT 'competitions', count(*) FROM competitions
UNION ALL SELECT 'sport_events', count(*) FROM sport_events
UNION ALL SELECT 'markets', count(*) FROM markets
UNION ALL SELECT 'selections', count(*) FROM selections
UNION ALL SELECT 'bets', count(*) FROM bets
UNION ALL SELECT 'bet_selections', count(*) FROM bet_selections
UNION ALL SELECT 'wallet_transactions', count(*) FROM wallet_transactions
UNION ALL SELECT 'experiments', count(*) FROM experiments
UNION ALL SELECT 'experiment_assignments', count(*) FROM experiment_assignments
