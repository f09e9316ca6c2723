-- Revenue is rebuilt in full as of every delivery, and each rebuild is compared with the last.
WITH field(id, money, time, text) AS (
    VALUES ('([0-9]{1,18}|"[0-9]{1,18}")',
            '(-?[0-9]{1,10}([.][0-9]{1,2})?|"-?[0-9]{1,10}([.][0-9]{1,2})?")',
            '(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
                || '|"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d")',
            '([^",\r\n]+|"([^"]|"")+")')
), record(pattern) AS (
    SELECT concat_ws(',', id, '(' || id || '|""|)', text, money, money, '(' || money || '|""|)',
                     text, time, '(' || time || '|""|)', text)
    FROM field
), split AS (
    SELECT line_id, landed_ts, list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS f
    FROM bet_feed
    WHERE regexp_full_match(line, (SELECT pattern FROM record))
), accepted AS (
    SELECT line_id, landed_ts, f[1]::BIGINT AS bet_id, f[2]::BIGINT AS user_id, f[3] AS bet_type,
           f[4]::DECIMAL(12, 2) AS stake, f[5]::DECIMAL(12, 2) AS potential_payout,
           f[6]::DECIMAL(12, 2) AS actual_payout, f[7] AS status,
           try_cast(f[8] AS TIMESTAMP) AS placed_ts, try_cast(f[9] AS TIMESTAMP) AS settled_ts,
           f[10] AS currency
    FROM split
    WHERE placed_ts IS NOT NULL AND (settled_ts IS NULL) = (f[9] IS NULL)
), versions AS (
    SELECT *, dense_rank() OVER (ORDER BY landed_ts) AS delivery FROM accepted
    UNION ALL BY NAME
    SELECT *, 0 AS delivery FROM bets
), current_bets AS (
    FROM (SELECT *, unnest(range(delivery, (SELECT max(delivery) + 1 FROM versions))) AS as_of FROM versions)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, bet_id
        ORDER BY delivery DESC, line_id DESC, settled_ts DESC NULLS LAST, status DESC,
                 actual_payout DESC NULLS LAST, stake DESC, user_id DESC NULLS LAST, currency DESC) = 1
), rebuilt AS (
    SELECT as_of, settled_ts::DATE AS settlement_date, currency,
           count(*) AS bets, sum(stake - coalesce(actual_payout, 0)) AS total
    FROM current_bets SEMI JOIN users USING (user_id)
    WHERE status IN ('won', 'lost') AND settled_ts IS NOT NULL
    GROUP BY ALL
)
SELECT landed_ts, settlement_date, currency,
       coalesce(bets, 0) AS settled_bets, coalesce(total, 0) AS ggr,
       settled_bets - coalesce(old_bets, 0) AS bets_change, ggr - coalesce(old_total, 0) AS ggr_change
FROM rebuilt
FULL JOIN (SELECT as_of + 1 AS as_of, settlement_date, currency, bets AS old_bets, total AS old_total
           FROM rebuilt) USING (as_of, settlement_date, currency)
JOIN (SELECT DISTINCT delivery AS as_of, landed_ts FROM versions WHERE delivery > 0) USING (as_of)
WHERE bets_change <> 0 OR ggr_change <> 0
