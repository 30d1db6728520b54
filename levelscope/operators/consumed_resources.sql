-- Buy and use actions of the processing date with the items they consumed.
WITH scope AS (
    SELECT DISTINCT application_cd FROM games
    WHERE upper(application_family_name) IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4', 'GAME 5')
), norm AS (
    SELECT application_cd, upper(trim(resource_cd, ' ')) AS resource_cd,
           upper(trim(resource_group_type_cd, ' ')) AS resource_group_type_cd
    FROM resources
), cls AS (
    SELECT application_cd, resource_cd,
           CASE WHEN resource_group_type_cd IS NOT NULL THEN 1 ELSE 0 END AS declared,
           CASE WHEN resource_group_type_cd IS NOT NULL THEN
                    CASE WHEN application_cd IN (1111, 2222, 3333, 4444) AND resource_cd LIKE '%PLUS%MOVE%'
                         THEN 'EXTRA MOVES' ELSE resource_group_type_cd END
                WHEN resource_cd LIKE '%EXTRA%MOVE%' OR resource_cd LIKE '%KEEP%PLAY%'
                     OR resource_cd LIKE '%EXTRA%BU%' OR resource_cd LIKE '%MOVES%' THEN 'EXTRA_MOVE'
                WHEN resource_cd LIKE '%LIFE%' OR resource_cd LIKE '%LIVES%' THEN 'LIVE'
                WHEN resource_cd IS NULL OR resource_cd LIKE '%HEART%' THEN 'OTHERS'
                ELSE 'POWER_UP' END AS resource_group_type_cd
    FROM norm
), cat AS (
    SELECT application_cd, resource_cd, resource_group_type_cd FROM (
        SELECT *, row_number() OVER (PARTITION BY application_cd, resource_cd
                                     ORDER BY declared DESC, resource_group_type_cd ASC) AS pos
        FROM cls) WHERE pos = 1
), ga AS (
    SELECT DISTINCT ON (session_uuid) * FROM game_activity
    WHERE application_cd IN (SELECT application_cd FROM scope) AND activity_dt = (SELECT max(round_start_dt) - 1 FROM rounds)
),
el AS (
    SELECT application_cd, account_id, activity_dt, unnest(resource_action_lst) AS e FROM ga
),
consumed AS (
    SELECT application_cd, account_id, activity_dt, e.action AS action, e.dateTime AS operation_moment,
           CASE WHEN e.actions IS NULL THEN NULL
                WHEN len(list_filter(e.actions, lambda x: x.credits > 0 AND x."group".usage = 'IMMEDIATE')) > 0
                    THEN list_transform(list_filter(e.actions, lambda x: x.credits > 0), lambda x: x.resourceId)
                ELSE list_transform(list_filter(e.actions, lambda x: x.debits > 0 AND x.credits = 0),
                                    lambda x: x.resourceId) END AS debited_resources
    FROM el WHERE upper(e.action) IN ('BUYWITHGAMECURRENCY', 'USE')
),
usage AS (
    SELECT u.application_cd, u.account_id, u.activity_dt, u.action, u.operation_moment, u.c AS debited_resource_col,
           cat.resource_cd, cat.resource_group_type_cd
    FROM (SELECT *, upper(trim(item, ' ')) AS c FROM (SELECT *, unnest(debited_resources) AS item FROM consumed)) u
    JOIN cat ON cat.application_cd = u.application_cd AND cat.resource_cd = u.c
    WHERE u.c IS NOT NULL AND u.c <> 'COINS'
) SELECT * FROM consumed
