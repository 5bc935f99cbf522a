SELECT submission_id,
    nullif(regexp_replace(COLUMNS(* EXCLUDE (submission_id, submitted_at)),
        '^[\s\v\x85\pZ]*$', ''), '') AS '\0'
FROM submissions
