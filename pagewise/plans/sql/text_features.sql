SELECT doc_stem, row_no, CAST(length(text) AS INTEGER) AS text_length,
       CAST(len(regexp_extract_all(text, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS word_count,
       CAST(regexp_matches(text, '\p{Lu}') AND NOT regexp_matches(text, '[\p{Ll}\p{Lt}]') AS INTEGER) AS is_uppercase,
       CAST(regexp_matches(text, '[\p{Lu}\p{Lt}\p{Ll}]')
            AND NOT regexp_matches(text, '[\p{Lu}\p{Lt}\p{Ll}][\p{Lu}\p{Lt}]')
            AND NOT regexp_matches(text, '(?:^|[^\p{Lu}\p{Lt}\p{Ll}])\p{Ll}') AS INTEGER) AS is_titlecase,
       CAST(regexp_matches(text, '[.!?:][\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') AS INTEGER) AS ends_with_punctuation,
       CAST(regexp_full_match(replace(regexp_extract(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)', 1), '.', ''), '\p{Nd}+') AS INTEGER) AS starts_with_number,
       CAST(contains(text, ':') AS INTEGER) AS has_colon,
       CAST(regexp_matches(text, '\p{Nd}') AS INTEGER) AS has_digits,
       CAST(regexp_matches(text, '[^\p{L}\p{N}_\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') AS INTEGER) AS has_special_chars,
       CAST(regexp_matches(text, '^[A-Z]') AS INTEGER) AS starts_with_capital
FROM span_rows WHERE text IS NOT NULL
