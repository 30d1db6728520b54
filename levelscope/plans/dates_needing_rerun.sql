-- Dates with rows received after midnight following the newest round date.
WITH w AS (SELECT CAST(max(round_start_dt) + 1 AS TIMESTAMP) AS ts FROM rounds),
d AS (
    SELECT round_start_dt AS report_dt FROM rounds, w WHERE received_dttm > w.ts
    UNION ALL
    SELECT activity_dt FROM game_activity, w WHERE received_dttm > w.ts
    UNION ALL
    SELECT session_dt FROM game_activity, w
    WHERE received_dttm > w.ts AND session_dt IS DISTINCT FROM activity_dt
)
SELECT report_dt, count(*) AS new_rows FROM d WHERE report_dt IS NOT NULL GROUP BY 1
