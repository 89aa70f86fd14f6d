WITH d AS (SELECT DISTINCT * FROM span_rows)
SELECT doc_stem, row_number() OVER (PARTITION BY doc_stem ORDER BY row_no) - 1 AS row_no,
       text, font_size, bold, italic, x0, y0, x1, y1, page
FROM d
