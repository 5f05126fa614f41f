-- Stripped, non-blank manifest paths that select no captured line.
SELECT DISTINCT regexp_replace(path, '^\s+|\s+$', '', 'g') AS path
FROM capture_manifest
WHERE length(regexp_replace(path, '^\s+|\s+$', '', 'g')) > 0
  AND regexp_replace(path, '^\s+|\s+$', '', 'g') NOT IN (SELECT DISTINCT source_file FROM feed_lines)
