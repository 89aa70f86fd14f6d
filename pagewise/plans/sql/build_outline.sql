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
), gated AS (
    SELECT *, regexp_replace(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stripped FROM flat WHERE text IS NOT NULL
), inf AS (
    SELECT doc_stem, span_idx, stripped AS text,
           CAST(coalesce(size, 0.0) AS DOUBLE) AS font_size,
           CASE WHEN contains(lower(font), 'bold') THEN 1 ELSE 0 END AS bold,
           CASE WHEN contains(lower(font), 'italic') OR contains(lower(font), 'oblique') THEN 1 ELSE 0 END AS italic,
           bbox[1] AS x0, bbox[2] AS y0, bbox[3] AS x1, bbox[4] AS y1, page,
           CASE WHEN bbox[2] / nullif(page_height, 0) <= 0.15 THEN 1 ELSE 0 END AS is_near_top,
           CASE WHEN bbox[2] / nullif(page_height, 0) >= 0.85 THEN 1 ELSE 0 END AS is_near_bottom,
           CASE WHEN bbox[1] / nullif(page_width, 0) <= 0.1 OR bbox[1] / nullif(page_width, 0) >= 0.9 THEN 1 ELSE 0 END AS is_near_edge
    FROM gated
    WHERE length(stripped) BETWEEN 3 AND 50
      AND NOT (coalesce(bbox[2] <= page_height * 0.1 OR bbox[2] >= page_height * 0.9, false)
               AND regexp_full_match(lower(stripped), '(?s)(?:\p{Nd}+|\p{Nd}+[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*of[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}+|\p{Nd}+[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}+|\p{Nd}{1,2}[/-]\p{Nd}{1,2}[/-]\p{Nd}{2,4}|\p{Nd}{4}[/-]\p{Nd}{1,2}[/-]\p{Nd}{1,2}|(?:page|version|rev)[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}.*|(?:document|doc)[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*#.*|(?:copyright|©|confidential|proprietary|draft|www\.|http|continued|cont\.).*|\.com|\.org|\.net)'))
), stats AS (
    SELECT doc_stem,
           quantile_cont(font_size, 0.7) AS q70,
           quantile_cont(font_size, 0.8) AS q80,
           quantile_cont(font_size, 0.9) AS q90,
           quantile_cont(font_size, 0.8) FILTER (WHERE page = 0) AS p80
    FROM inf GROUP BY doc_stem
), title AS (
    SELECT i.doc_stem, min(i.span_idx) AS title_idx
    FROM inf i JOIN stats s USING (doc_stem)
    WHERE i.page = 0 AND (i.font_size >= s.p80 OR i.bold = 1 OR length(i.text) BETWEEN 3 AND 50)
    GROUP BY i.doc_stem
), lv AS (
    SELECT i.*,
           CASE
             WHEN i.span_idx = t.title_idx THEN 'TITLE'
             WHEN CAST(i.font_size >= s.q70 AS INTEGER) + CAST(i.bold = 1 AS INTEGER)
                  + CAST(length(i.text) BETWEEN 3 AND 60 AS INTEGER)
                  + CAST(NOT (regexp_matches(i.text, '\p{Ll}') AND NOT regexp_matches(i.text, '[\p{Lu}\p{Lt}]')) AS INTEGER) < 2
               THEN 'normal'
             WHEN i.font_size >= s.q90 THEN 'H1'
             WHEN i.font_size >= s.q80 THEN 'H2'
             ELSE 'H3'
           END AS label
    FROM inf i JOIN stats s USING (doc_stem) LEFT JOIN title t USING (doc_stem)
), heads AS (
    SELECT * FROM lv WHERE label IN ('TITLE', 'H1', 'H2', 'H3', 'H4', 'H5')
), pos AS (
    SELECT doc_stem, text, count(*) AS n,
           avg(is_near_top) AS top_share, avg(is_near_bottom) AS bottom_share
    FROM heads GROUP BY doc_stem, text
    HAVING count(*) >= 2 AND (avg(is_near_top) > 0.6 OR avg(is_near_bottom) > 0.6)
), templated AS (
    SELECT *, array_to_string(list_transform(regexp_extract_all(regexp_replace(text, '\p{Nd}+', '#NUM#', 'g'), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+'), lambda w: CASE WHEN regexp_full_match(w, '[ivxlcdmIVXLCDM]+') THEN '#ROM#' ELSE w END), '') AS template FROM heads
), families AS (
    SELECT doc_stem, template FROM templated
    WHERE contains(template, '#NUM#') OR contains(template, '#ROM#')
    GROUP BY doc_stem, template
    HAVING count(DISTINCT text) >= 2 AND count(DISTINCT page) >= 2
       AND (sum(is_near_top) + sum(is_near_bottom)) / count(*) > 0.5
), tpl AS (
    SELECT DISTINCT t.doc_stem, t.text, t.template FROM templated t JOIN families f USING (doc_stem, template)
), running AS (
    SELECT doc_stem, text FROM pos UNION SELECT doc_stem, text FROM tpl
), demoted AS (
    SELECT lv.*,
           CASE WHEN r.text IS NOT NULL AND lv.label IN ('TITLE', 'H1', 'H2', 'H3', 'H4', 'H5') THEN 'normal' ELSE lv.label END AS label2
    FROM lv LEFT JOIN running r ON lv.doc_stem = r.doc_stem AND lv.text = r.text
), pc AS (
    SELECT doc_stem, count(DISTINCT page) AS n_pages FROM inf GROUP BY doc_stem
), numbered AS (
    SELECT d.*, greatest(3, CAST(floor(pc.n_pages / 2) AS BIGINT)) AS cap,
           CASE WHEN d.label2 IN ('TITLE', 'H1', 'H2', 'H3', 'H4', 'H5')
                THEN row_number() OVER (PARTITION BY d.doc_stem, d.text, d.label2 IN ('TITLE', 'H1', 'H2', 'H3', 'H4', 'H5') ORDER BY d.span_idx) END AS occ
    FROM demoted d JOIN pc USING (doc_stem)
), cleaned AS (
    SELECT doc_stem, span_idx, text, page, font_size, bold, is_near_top, is_near_bottom,
           CASE WHEN occ > cap THEN 'normal' ELSE label2 END AS label
    FROM numbered
)
SELECT doc_stem,
       CAST(row_number() OVER (PARTITION BY doc_stem ORDER BY span_idx) - 1 AS INTEGER) AS item_idx,
       label AS level, text, CAST(page + 1 AS INTEGER) AS page
FROM cleaned WHERE label IN ('H1', 'H2', 'H3', 'H4', 'H5')
