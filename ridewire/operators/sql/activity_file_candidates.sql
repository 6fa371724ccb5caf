-- .fit files (any letter case) directly inside a rider folder.
SELECT rider_id, split_part(path, '/', -1) AS file_name, path, length, modification_time
FROM activity_files
WHERE starts_with(split_part(path, '/', -2), 'rider_id=')
  AND lower(right(split_part(path, '/', -1), 4)) = '.fit'
