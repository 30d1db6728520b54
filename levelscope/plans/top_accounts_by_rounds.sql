-- Per date, the ten accounts with the most rounds and their share of the date's rounds.
WITH u AS (SELECT DISTINCT round_start_dt, account_id, round_uuid FROM rounds),
per AS (SELECT round_start_dt, account_id, count(*) AS rounds FROM u GROUP BY 1, 2),
tot AS (SELECT round_start_dt, sum(rounds) AS total FROM per GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY round_start_dt ORDER BY rounds DESC, account_id) AS pos FROM per)
SELECT r.round_start_dt, CAST(r.pos AS INTEGER) AS rank, r.account_id, r.rounds,
       CAST(r.rounds AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM ranked r JOIN tot t USING (round_start_dt) WHERE r.pos <= 10
