WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines
), shared AS (
    SELECT core, true AS is_shared FROM trimmed WHERE core <> '' GROUP BY core HAVING count(DISTINCT [source]) >= 8
), cleaned AS (
    SELECT doc_id, count(is_shared) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_shared IS NULL), '') AS text
    FROM trimmed LEFT JOIN shared USING (core)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
