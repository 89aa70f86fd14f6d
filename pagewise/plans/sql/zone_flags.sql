WITH flat_pages AS (
    SELECT doc_stem, unnest(pages) AS p, generate_subscripts(pages, 1) - 1 AS page
    FROM layouts WHERE pages IS NOT NULL
), flat_blocks AS (
    SELECT doc_stem, page, p.width AS page_width, p.height AS page_height,
           unnest(p.blocks) AS b, generate_subscripts(p.blocks, 1) AS bi
    FROM flat_pages
), flat_lines AS (
    SELECT doc_stem, page, page_width, page_height, bi,
           unnest(b.lines) AS l, generate_subscripts(b.lines, 1) AS li
    FROM flat_blocks WHERE b.type = 0
), flat_spans AS (
    SELECT doc_stem, page, page_width, page_height, bi, li,
           unnest(l.spans) AS s, generate_subscripts(l.spans, 1) AS si
    FROM flat_lines
), flat AS (
    SELECT doc_stem,
           CAST(row_number() OVER (PARTITION BY doc_stem ORDER BY page, bi, li, si) - 1 AS INTEGER) AS span_idx,
           CAST(page AS INTEGER) AS page, page_width, page_height,
           s.text AS text, s.size AS size, s.font AS font, s.bbox AS bbox
    FROM flat_spans
)
SELECT doc_stem, span_idx,
       CASE WHEN bbox[2] / nullif(page_height, 0) <= 0.15 THEN 1 ELSE 0 END AS is_near_top,
       CASE WHEN bbox[2] / nullif(page_height, 0) >= 0.85 THEN 1 ELSE 0 END AS is_near_bottom,
       CASE WHEN bbox[1] / nullif(page_width, 0) <= 0.1 OR bbox[1] / nullif(page_width, 0) >= 0.9 THEN 1 ELSE 0 END AS is_near_edge
FROM flat
