WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents
), numbered AS (
    SELECT row_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered
), boilerplate AS (
    SELECT content, true AS doomed FROM trimmed WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT row_id, count(doomed) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (doomed IS NULL), '') AS text
    FROM trimmed LEFT JOIN boilerplate USING (content)
    GROUP BY row_id
)
SELECT doc_id, text, coalesce(removed_lines, 0) AS removed_lines
FROM split LEFT JOIN cleaned USING (row_id)
