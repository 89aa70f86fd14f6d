WITH files AS (
    SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS parent FROM source_files
), root AS (
    SELECT arg_min(parent, length(parent)) AS parent FROM files
), candidates AS (
    SELECT f.file_path, substring(f.file_name, 1, length(f.file_name) - 4) AS doc_stem, f.size_bytes, f.modified_at
    FROM files f JOIN root r ON f.parent = r.parent
    WHERE lower(f.file_name) LIKE '%.pdf' AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
      AND f.size_bytes > 0
)
SELECT file_path, doc_stem, size_bytes, modified_at FROM candidates
