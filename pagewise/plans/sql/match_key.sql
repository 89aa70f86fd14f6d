WITH texts AS (
    SELECT text FROM span_rows
    UNION SELECT title FROM annotations
    UNION SELECT unnest(outline).text FROM annotations
)
SELECT text, regexp_replace(lower(text), '[^\p{L}\p{N}_]+', '', 'g') AS key FROM texts WHERE text IS NOT NULL
