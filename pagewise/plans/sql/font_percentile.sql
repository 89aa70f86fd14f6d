WITH s AS (
    SELECT doc_stem, row_no, text, CAST(coalesce(font_size, 0.0) AS DOUBLE) AS font_size, page, x0, y0
    FROM span_rows WHERE text IS NOT NULL
), pf AS (
    SELECT *,
           (x0 - min(x0) OVER w) / (max(x0) OVER w - min(x0) OVER w + 1e-6) AS relative_x,
           (y0 - min(y0) OVER w) / (max(y0) OVER w - min(y0) OVER w + 1e-6) AS relative_y,
           CAST(dense_rank() OVER (PARTITION BY doc_stem, page ORDER BY font_size DESC) AS DOUBLE) AS font_size_rank,
           (rank() OVER (PARTITION BY doc_stem, page ORDER BY font_size)
             + (count(*) OVER (PARTITION BY doc_stem, page, font_size) - 1) / 2.0) / count(*) OVER w AS font_size_percentile
    FROM s WINDOW w AS (PARTITION BY doc_stem, page)
)
SELECT doc_stem, row_no, page, font_size_percentile FROM pf
