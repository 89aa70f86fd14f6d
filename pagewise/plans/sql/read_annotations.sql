WITH a AS (SELECT doc_stem, coalesce(title, '') AS title, coalesce(outline, []) AS outline FROM annotations),
items AS (
    SELECT doc_stem, title, CAST(generate_subscripts(outline, 1) - 1 AS INTEGER) AS item_idx, unnest(outline) AS i FROM a
)
SELECT doc_stem, title, item_idx, i.level AS level, i.text AS item_text, i.page AS item_page FROM items
UNION ALL
SELECT doc_stem, title, NULL, NULL, NULL, NULL FROM a WHERE len(outline) = 0
