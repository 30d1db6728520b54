-- Players per app and first active date, and how many played again 1, 7 and 30 days later,
-- up to the day before the newest round date; returns after that day are not yet observable (NULL).
WITH params AS (SELECT max(round_start_dt) - 1 AS as_of FROM rounds),
days AS (
    SELECT DISTINCT application_cd, account_id, round_start_dt
    FROM rounds, params WHERE round_start_dt <= params.as_of
),
firsts AS (
    SELECT application_cd, account_id, min(round_start_dt) AS cohort_dt FROM days GROUP BY 1, 2
),
flags AS (
    SELECT f.application_cd, f.cohort_dt,
           max(CASE WHEN d.round_start_dt = f.cohort_dt + 1 THEN 1 ELSE 0 END) AS r1,
           max(CASE WHEN d.round_start_dt = f.cohort_dt + 7 THEN 1 ELSE 0 END) AS r7,
           max(CASE WHEN d.round_start_dt = f.cohort_dt + 30 THEN 1 ELSE 0 END) AS r30
    FROM firsts f JOIN days d ON d.application_cd = f.application_cd AND d.account_id = f.account_id
    GROUP BY f.application_cd, f.account_id, f.cohort_dt
)
SELECT application_cd, cohort_dt, count(*) AS cohort_players,
       CASE WHEN cohort_dt + 1 <= (SELECT as_of FROM params) THEN sum(r1) END AS retained_d1,
       CASE WHEN cohort_dt + 7 <= (SELECT as_of FROM params) THEN sum(r7) END AS retained_d7,
       CASE WHEN cohort_dt + 30 <= (SELECT as_of FROM params) THEN sum(r30) END AS retained_d30
FROM flags GROUP BY 1, 2
