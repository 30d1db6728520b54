-- Rounds, rounds arriving more than a day after their start, and the largest delay in hours, per date.
WITH u AS (SELECT DISTINCT ON (round_uuid) round_start_dt, round_start_dttm, received_dttm FROM rounds)
SELECT round_start_dt, count(*) AS rounds,
       count(*) FILTER (WHERE received_dttm > round_start_dttm + INTERVAL 1 DAY) AS late_rounds,
       max(epoch_us(received_dttm) - epoch_us(round_start_dttm)) / 3600000000.0 AS max_delay_hours
FROM u GROUP BY 1
