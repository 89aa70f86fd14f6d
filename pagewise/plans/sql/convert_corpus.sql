WITH files AS (
    SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS parent FROM source_files
), root AS (
    SELECT arg_min(parent, length(parent)) AS parent FROM files
), candidates AS (
    SELECT f.file_path, substring(f.file_name, 1, length(f.file_name) - 4) AS doc_stem, f.size_bytes, f.modified_at
    FROM files f JOIN root r ON f.parent = r.parent
    WHERE lower(f.file_name) LIKE '%.pdf' AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
      AND f.size_bytes > 0
), latest AS (
    SELECT doc_stem, max(modified_at) AS out_at FROM span_outputs GROUP BY doc_stem
), stale AS (
    SELECT c.file_path, c.doc_stem, CASE WHEN l.out_at IS NULL THEN 'missing' ELSE 'outdated' END AS reason
    FROM candidates c LEFT JOIN latest l USING (doc_stem)
    WHERE l.out_at IS NULL OR l.out_at <= c.modified_at
), flat_pages AS (
    SELECT s.doc_stem, unnest(l.pages) AS p, generate_subscripts(l.pages, 1) - 1 AS page
    FROM layouts l JOIN stale s USING (file_path) WHERE l.pages IS NOT NULL AND l.error IS NULL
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
), conv AS (
    SELECT doc_stem, span_idx, regexp_replace(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text,
           CAST(coalesce(size, 0.0) AS DOUBLE) AS font_size,
           CASE WHEN contains(lower(font), 'bold') THEN 1 ELSE 0 END AS bold,
           CASE WHEN contains(lower(font), 'italic') OR contains(lower(font), 'oblique') THEN 1 ELSE 0 END AS italic,
           bbox[1] AS x0, bbox[2] AS y0, bbox[3] AS x1, bbox[4] AS y1, page
    FROM flat WHERE text IS NOT NULL AND length(regexp_replace(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) BETWEEN 1 AND 50
)
SELECT * FROM conv
