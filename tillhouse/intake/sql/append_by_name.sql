SELECT * EXCLUDE (line_no) FROM merged_records
UNION ALL BY NAME
SELECT * EXCLUDE (submission_id, submitted_at) FROM submissions
