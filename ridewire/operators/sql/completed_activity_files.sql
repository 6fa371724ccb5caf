-- Activity file candidates without the in-progress file.
SELECT rider_id, file_name, path FROM $activity_file_candidates
WHERE file_name <> 'inProgressActivity.fit'
