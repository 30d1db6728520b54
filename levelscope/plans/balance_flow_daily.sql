-- Daily item inflow and outflow per item group implied by consecutive same-day balance snapshots of the
-- balance report's accounts (GAME 1, last 90 days, without accounts blacklisted under MAHJONG).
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
    SELECT account_id, activity_dt, e."group".name AS group_name, e.balance AS balance,
           CASE WHEN regexp_full_match(e.dateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?')
                THEN TRY_CAST(substr(e.dateTime, 1, 10) AS DATE) END AS balance_date
    FROM (SELECT *, unnest(balance_lst) AS e FROM el)
),
held AS (
    SELECT account_id, group_name, activity_dt, sum(CAST(balance AS HUGEINT)) AS held
    FROM flat WHERE balance_date = activity_dt GROUP BY 1, 2, 3
    HAVING sum(balance) IS NOT NULL
),
deltas AS (
    SELECT activity_dt, group_name,
           held - lag(held) OVER (PARTITION BY account_id, group_name ORDER BY activity_dt) AS delta
    FROM held
)
SELECT activity_dt, group_name AS resource_group_name, count(*) AS accounts,
       CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS inflow_qty,
       CAST(coalesce(-sum(delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS outflow_qty,
       CAST(sum(delta) AS BIGINT) AS net_qty
FROM deltas WHERE delta IS NOT NULL
GROUP BY 1, 2
