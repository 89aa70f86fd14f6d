SELECT doc_stem, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_docs FROM span_rows GROUP BY doc_stem
UNION ALL
SELECT NULL AS doc_stem, count(*) AS n_rows, count(DISTINCT doc_stem) AS n_docs FROM span_rows
