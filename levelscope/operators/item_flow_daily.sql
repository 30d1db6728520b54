-- Daily inflow and outflow per app, item and action from every action line.
WITH ga AS (SELECT DISTINCT ON (session_uuid) * FROM game_activity),
el AS (SELECT application_cd, account_id, activity_dt, unnest(resource_action_lst) AS e FROM ga),
ln AS (SELECT application_cd, account_id, activity_dt, upper(e.action) AS action, unnest(e.actions) AS l FROM el)
SELECT activity_dt, application_cd, upper(trim(l.resourceId, ' ')) AS resource_cd, action,
       CAST(sum(l.credits) AS BIGINT) AS inflow_qty, CAST(sum(l.debits) AS BIGINT) AS outflow_qty,
       count(*) AS lines, count(DISTINCT account_id) AS accounts
FROM ln WHERE l.resourceId IS NOT NULL GROUP BY 1, 2, 3, 4
