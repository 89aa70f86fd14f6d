WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY doc_stem, row_no) AS copy FROM span_rows
)
SELECT doc_stem, row_no,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN regexp_replace(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'blank_text'
            WHEN font_size IS NULL OR isnan(font_size) THEN 'null_size'
            WHEN x1 < x0 OR y1 < y0 THEN 'bad_box'
            WHEN copy > 1 THEN 'duplicate' END AS issue
FROM r
