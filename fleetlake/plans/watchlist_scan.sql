-- Clean watch-list keys per file.
SELECT DISTINCT file, k AS key FROM (
    SELECT file, regexp_replace(replace(text, chr(13), ''), '^\s+|\s+$', '', 'g') AS k FROM watch_list)
WHERE k <> '' AND NOT starts_with(k, '#')
