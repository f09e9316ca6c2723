WITH RECURSIVE slips AS (
    SELECT DISTINCT user_id, selection_id, stake, date_trunc('minute', placed_ts) AS minute
    FROM bets JOIN bet_selections USING (bet_id)
    WHERE bet_type = 'single'
), pairs AS (
    SELECT a.user_id, b.user_id AS other
    FROM slips a JOIN slips b USING (selection_id, stake, minute)
    WHERE a.user_id != b.user_id
    GROUP BY 1, 2
    HAVING count(DISTINCT selection_id) >= 3
), reach(user_id, other) AS (
    FROM pairs
    UNION
    SELECT reach.user_id, pairs.other FROM reach JOIN pairs ON reach.other = pairs.user_id
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM pairs WHERE pairs.user_id = reach.user_id) AS links
FROM reach
GROUP BY 1
