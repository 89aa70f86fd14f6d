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
), feats AS (
    SELECT doc_stem, row_no, text, font_size, page, CAST(length(text) AS INTEGER) AS text_length,
       CAST(len(regexp_extract_all(text, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS word_count,
       CAST(regexp_matches(text, '\p{Lu}') AND NOT regexp_matches(text, '[\p{Ll}\p{Lt}]') AS INTEGER) AS is_uppercase,
       CAST(regexp_matches(text, '[\p{Lu}\p{Lt}\p{Ll}]')
            AND NOT regexp_matches(text, '[\p{Lu}\p{Lt}\p{Ll}][\p{Lu}\p{Lt}]')
            AND NOT regexp_matches(text, '(?:^|[^\p{Lu}\p{Lt}\p{Ll}])\p{Ll}') AS INTEGER) AS is_titlecase,
       CAST(regexp_matches(text, '[.!?:][\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') AS INTEGER) AS ends_with_punctuation,
       CAST(regexp_full_match(replace(regexp_extract(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)', 1), '.', ''), '\p{Nd}+') AS INTEGER) AS starts_with_number,
       CAST(contains(text, ':') AS INTEGER) AS has_colon,
           relative_x, relative_y, font_size_rank, CAST(font_size_rank = 1 AS INTEGER) AS is_largest_font,
           font_size_percentile,
           CAST(regexp_matches(text, '\p{Nd}') AS INTEGER) AS has_digits,
       CAST(regexp_matches(text, '[^\p{L}\p{N}_\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS INTEGER) AS has_special_chars,
       CAST(regexp_matches(text, '^[A-Z]') AS INTEGER) AS starts_with_capital
    FROM pf
), long AS (
    SELECT doc_stem, 'font_size' AS feature, CAST(font_size AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'text_length' AS feature, CAST(text_length AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'word_count' AS feature, CAST(word_count AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'is_uppercase' AS feature, CAST(is_uppercase AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'is_titlecase' AS feature, CAST(is_titlecase AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'ends_with_punctuation' AS feature, CAST(ends_with_punctuation AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'starts_with_number' AS feature, CAST(starts_with_number AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'has_colon' AS feature, CAST(has_colon AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'relative_x' AS feature, CAST(relative_x AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'relative_y' AS feature, CAST(relative_y AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'font_size_rank' AS feature, CAST(font_size_rank AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'is_largest_font' AS feature, CAST(is_largest_font AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'font_size_percentile' AS feature, CAST(font_size_percentile AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'has_digits' AS feature, CAST(has_digits AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'has_special_chars' AS feature, CAST(has_special_chars AS DOUBLE) AS value FROM feats
    UNION ALL SELECT doc_stem, 'starts_with_capital' AS feature, CAST(starts_with_capital AS DOUBLE) AS value FROM feats
)
SELECT doc_stem, feature, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY doc_stem, feature
