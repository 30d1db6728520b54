-- Attempt of each won round below the outlier cap, else 0.
SELECT r.round_uuid, CAST(CASE WHEN r.round_result_cd = 'win' AND r.attempt_num < 200 THEN r.attempt_num ELSE 0 END AS INTEGER) AS attempts_to_win FROM (SELECT DISTINCT ON (round_uuid) * FROM rounds) r
