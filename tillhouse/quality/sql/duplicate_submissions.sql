WITH contents AS (
    SELECT submission_id, submitted_at,
        list_transform([*COLUMNS(* EXCLUDE (submission_id, submitted_at))],
            lambda x: coalesce(x, '')) AS content
    FROM submissions
), gaps AS (
    SELECT *,
        coalesce(submitted_at <= lag(submitted_at) OVER w + INTERVAL 10 MINUTE, false) AS is_resend
    FROM contents
    WINDOW w AS (PARTITION BY content ORDER BY submitted_at, submission_id)
), chains AS (
    SELECT *, count_if(NOT is_resend) OVER w AS chain
    FROM gaps
    WINDOW w AS (PARTITION BY content ORDER BY submitted_at, submission_id)
)
SELECT submission_id,
    first_value(submission_id) OVER w AS original_id,
    (row_number() OVER w - 1)::INT AS resend_no
FROM chains
WINDOW w AS (PARTITION BY content, chain ORDER BY submitted_at, submission_id)
QUALIFY resend_no > 0
