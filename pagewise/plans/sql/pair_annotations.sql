WITH s AS (SELECT doc_stem, count(*) AS n FROM span_rows GROUP BY doc_stem),
a AS (SELECT DISTINCT doc_stem FROM annotations)
SELECT coalesce(s.doc_stem, a.doc_stem) AS doc_stem,
       CASE WHEN s.doc_stem IS NOT NULL AND a.doc_stem IS NOT NULL THEN 'paired'
            WHEN s.doc_stem IS NOT NULL THEN 'no_annotation' ELSE 'no_spans' END AS status,
       coalesce(s.n, 0) AS n_rows
FROM s FULL OUTER JOIN a ON s.doc_stem = a.doc_stem
