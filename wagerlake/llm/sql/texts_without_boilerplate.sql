-- The sources of every line are counted exactly; no sketch is used.
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 8 AS goes FROM lines GROUP BY trimmed
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS removed
    FROM lines JOIN spread USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, source, c.text, coalesce(removed, 0) AS n_lines_removed, length(c.text) AS n_chars
FROM documents LEFT JOIN cleaned c USING (doc_id)
