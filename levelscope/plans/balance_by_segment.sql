-- Accounts, entries and total quantity per day, segment and item group.
WITH params AS (SELECT max(activity_dt) AS t FROM account_activity),
bl AS (
    SELECT DISTINCT account_id FROM blacklist WHERE upper(application_family) = 'MAHJONG'
),
el AS (
    SELECT DISTINCT a.* FROM account_activity a, params
    WHERE upper(a.application_family_name) = 'GAME 1'
      AND a.activity_dt >= params.t - 90
      AND a.account_id NOT IN (SELECT account_id FROM bl)
),
flat AS (
    SELECT account_id, activity_dt, payer_ind,
           CAST(round(lifetime_gross_revenue, 2) AS DECIMAL(17, 2)) AS lifetime_iap_gros_rev_amt,
           application_family_name AS application_family, application_version_val, market_cd AS platform,
           country_stc.name AS country_name, max_level_cd,
           e."group".name AS group_name, e."group".type AS type, e."group".usage AS usage,
           e.balance AS balance,
           CASE WHEN regexp_full_match(e.dateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?')
                THEN TRY_CAST(substr(e.dateTime, 1, 10) AS DATE) END AS balance_date
    FROM (SELECT *, unnest(balance_lst) AS e FROM el)
),
same_day AS (
    SELECT * FROM flat WHERE balance_date = activity_dt
),
report AS (
    SELECT s.activity_dt, s.account_id,
           CASE WHEN s.payer_ind = 0 THEN 'Non-Payer' WHEN s.payer_ind = 1 THEN 'Payer' END AS payer_desc,
           CASE WHEN s.lifetime_iap_gros_rev_amt >= 500 THEN 1 ELSE 0 END AS vip_nd,
           s.application_family, s.application_version_val, s.platform AS market_cd, s.country_name,
           CASE WHEN s.max_level_cd IS NULL THEN 'Others'
                WHEN s.max_level_cd <= 0 THEN 'No Level'
                WHEN s.max_level_cd <= 60 THEN 'Levels 1 - 60'
                WHEN s.max_level_cd <= 120 THEN 'Levels 61 - 120'
                WHEN s.max_level_cd <= 180 THEN 'Levels 121 - 180'
                WHEN s.max_level_cd <= 500 THEN 'Levels 181 - 500'
                WHEN s.max_level_cd <= 1000 THEN 'Levels 501 - 1000'
                WHEN s.max_level_cd <= 2000 THEN 'Levels 1001 - 2000'
                WHEN s.max_level_cd <= 3000 THEN 'Levels 2001 - 3000'
                WHEN s.max_level_cd <= 4000 THEN 'Levels 3001 - 4000'
                WHEN s.max_level_cd <= 5000 THEN 'Levels 4001 - 5000'
                ELSE 'Levels 5000+' END AS level_bucket_desc,
           s.group_name AS resource_group_name, s.type AS resource_group_type_name, s.usage AS usage_desc,
           s.balance AS balance_qty
    FROM same_day s
)
SELECT activity_dt, payer_desc, vip_nd, level_bucket_desc, resource_group_name,
       count(DISTINCT account_id) AS accounts, count(*) AS entries, CAST(sum(balance_qty) AS BIGINT) AS balance_sum
FROM report GROUP BY 1, 2, 3, 4, 5
