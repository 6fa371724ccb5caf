-- Completed non-empty files whose bytes equal another file's, across riders.
WITH c AS (
    SELECT a.rider_id, split_part(a.path, '/', -1) AS file_name, a.path, a.content
    FROM activity_files a
    WHERE starts_with(split_part(a.path, '/', -2), 'rider_id=')
      AND lower(right(split_part(a.path, '/', -1), 4)) = '.fit'
      AND split_part(a.path, '/', -1) <> 'inProgressActivity.fit'
      AND a.length > 0
),
g AS (
    SELECT rider_id, file_name, path,
           count(*) OVER (PARTITION BY content) AS copies,
           min(path) OVER (PARTITION BY content) AS group_path
    FROM c
)
SELECT rider_id, file_name, path, CAST(copies AS BIGINT) AS copies, group_path FROM g WHERE copies >= 2
