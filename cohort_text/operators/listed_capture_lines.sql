-- Captured lines of every file the manifest lists (paths stripped, blank lines skipped).
WITH listed AS (
    SELECT DISTINCT regexp_replace(path, '^\s+|\s+$', '', 'g') AS source_file
    FROM capture_manifest
)
SELECT f.source_file, f.line_no, f.value
FROM feed_lines f
WHERE f.source_file IN (SELECT source_file FROM listed WHERE length(source_file) > 0)
