-- First payments per game family (upper-cased), date and progression band: accounts active that day that had
-- not paid before it, those that paid for the first time that day, and the share.
WITH days AS (
    SELECT upper(application_family_name) AS family, account_id, activity_dt,
           max(CASE WHEN payer_ind = 1 THEN 1 ELSE 0 END) AS paid, max(max_level_cd) AS lvl
    FROM account_activity GROUP BY 1, 2, 3
),
firsts AS (
    SELECT family, account_id, min(CASE WHEN paid = 1 THEN activity_dt END) AS first_pay,
           min(activity_dt) AS first_seen
    FROM days GROUP BY 1, 2
),
banded AS (
    SELECT d.family, d.activity_dt, f.first_pay, f.first_seen,
           CASE WHEN d.lvl IS NULL THEN 'Others'
                WHEN d.lvl <= 0 THEN 'No Level'
                WHEN d.lvl <= 60 THEN 'Levels 1 - 60'
                WHEN d.lvl <= 120 THEN 'Levels 61 - 120'
                WHEN d.lvl <= 180 THEN 'Levels 121 - 180'
                WHEN d.lvl <= 500 THEN 'Levels 181 - 500'
                WHEN d.lvl <= 1000 THEN 'Levels 501 - 1000'
                WHEN d.lvl <= 2000 THEN 'Levels 1001 - 2000'
                WHEN d.lvl <= 3000 THEN 'Levels 2001 - 3000'
                WHEN d.lvl <= 4000 THEN 'Levels 3001 - 4000'
                WHEN d.lvl <= 5000 THEN 'Levels 4001 - 5000'
                ELSE 'Levels 5000+' END AS level_bucket_desc
    FROM days d JOIN firsts f ON f.family = d.family AND f.account_id = d.account_id
)
SELECT family, activity_dt, level_bucket_desc, count(*) AS active_non_payers,
       count(*) FILTER (WHERE first_pay = activity_dt) AS new_payers,
       CAST(count(*) FILTER (WHERE first_pay = activity_dt) AS DOUBLE) / count(*) AS conversion_rate
FROM banded
WHERE first_pay IS NULL OR (first_pay >= activity_dt AND first_pay > first_seen)
GROUP BY 1, 2, 3
