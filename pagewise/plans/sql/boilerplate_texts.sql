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
SELECT doc_stem, span_idx, text, regexp_full_match(lower(regexp_replace(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '(?s)(?:\p{Nd}+|\p{Nd}+[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*of[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}+|\p{Nd}+[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}+|\p{Nd}{1,2}[/-]\p{Nd}{1,2}[/-]\p{Nd}{2,4}|\p{Nd}{4}[/-]\p{Nd}{1,2}[/-]\p{Nd}{1,2}|(?:page|version|rev)[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\p{Nd}.*|(?:document|doc)[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*#.*|(?:copyright|©|confidential|proprietary|draft|www\.|http|continued|cont\.).*|\.com|\.org|\.net)') AS is_boilerplate
FROM flat WHERE text IS NOT NULL
