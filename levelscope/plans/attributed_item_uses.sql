-- Item uses of the processing date that fall inside a round's level (1) or just before it (2), one row per
-- round and use, with the round's level.
WITH params AS (SELECT max(round_start_dt) - 1 AS d FROM rounds),
scope AS (
    SELECT DISTINCT application_cd FROM games
    WHERE upper(application_family_name) IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4', 'GAME 5')
),
lv AS (
    SELECT application_cd, upper(room_name) AS name_key, coalesce(upper(location_name), '') AS loc_key,
           min(order_num) AS order_num
    FROM levels WHERE room_name IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
    SELECT DISTINCT ON (round_uuid) rounds.* FROM rounds, params
    WHERE round_start_dt = params.d AND application_cd IN (SELECT application_cd FROM scope)
),
facts_all AS (
    SELECT r.application_cd, r.application_family_name, r.market_cd, r.round_start_dt, r.round_start_dttm,
           r.round_end_dttm,
           CAST(row_number() OVER (PARTITION BY r.application_cd, r.account_id, r.session_uuid
                                   ORDER BY r.round_start_dttm, r.round_uuid) AS INTEGER) AS daily_round_number,
           r.account_id, r.payer_ind, r.round_uuid, r.session_uuid,
           r.room_stc.location AS room_location, r.room_stc.name AS room_name,
           coalesce(lv.order_num, r.room_stc."order") AS room_order,
           CASE WHEN lv.order_num IS NULL THEN 'Side Content'
                WHEN lv.order_num <= 0 THEN NULL
                WHEN lv.order_num <= 100000 THEN 'Main Content'
                ELSE 'Side Content' END AS main_content_ind,
           r.round_result_cd, CAST(CASE WHEN r.round_result_cd = 'win' AND r.attempt_num < 200 THEN r.attempt_num ELSE 0 END AS INTEGER) AS attempts_to_win,
           r.round_moves_stc.remaining AS moves_remaining_group, r.round_moves_stc.used AS moves_used,
           CASE upper(r.application_family_name)
                WHEN 'GAME 1' THEN TRY_CAST(r.round_end_map['explosiveness'] AS DOUBLE)
                WHEN 'GAME 2' THEN CASE WHEN r.round_end_map['exploded'] IS NULL THEN NULL WHEN list_bool_and(list_transform(string_split(trim(r.round_end_map['exploded'], '[]'), ','), lambda p: regexp_full_match(p, '\s*[+-]?[0-9]+\s*'))) THEN CAST(list_sum(list_transform(string_split(trim(r.round_end_map['exploded'], '[]'), ','), lambda p: CAST(trim(p) AS BIGINT))) AS DOUBLE) END
                WHEN 'GAME 3' THEN CASE WHEN r.round_end_map['items_cleared_per_move'] IS NULL THEN NULL WHEN list_bool_and(list_transform(string_split(trim(r.round_end_map['items_cleared_per_move'], '[]'), ','), lambda p: regexp_full_match(p, '\s*[+-]?[0-9]+\s*'))) THEN CAST(list_sum(list_transform(string_split(trim(r.round_end_map['items_cleared_per_move'], '[]'), ','), lambda p: CAST(trim(p) AS BIGINT))) AS DOUBLE) END
                WHEN 'GAME 4' THEN TRY_CAST(r.round_end_map['pieces_cleared'] AS DOUBLE)
           END AS items_cleared,
           CASE WHEN r.round_end_map['shuffle'] IS NULL THEN CAST(0 AS BIGINT) ELSE CASE WHEN regexp_full_match(r.round_end_map['shuffle'], '\s*[+-]?[0-9]+\s*') THEN CAST(trim(r.round_end_map['shuffle']) AS BIGINT) END END AS reshuffle, CASE WHEN r.round_end_map['avg_fps'] IS NOT NULL THEN TRY_CAST(r.round_end_map['avg_fps'] AS DOUBLE) ELSE TRY_CAST(r.round_end_map['fps'] AS DOUBLE) END AS mean_fps, CASE WHEN r.round_seconds_qty IS NULL THEN NULL WHEN r.round_seconds_qty >= 0 THEN ((r.round_seconds_qty + 30) // 60) / 1000.0 ELSE -((-r.round_seconds_qty + 30) // 60) / 1000.0 END AS round_duration_min,
           lag(r.round_start_dttm) OVER w AS prev_start, lag(r.round_end_dttm) OVER w AS prev_end,
           lead(r.round_start_dttm) OVER w AS next_start, lead(r.round_end_dttm) OVER w AS next_end
    FROM r LEFT JOIN lv
      ON lv.application_cd = r.application_cd
     AND lv.name_key = upper(r.room_stc.name)
     AND lv.loc_key = coalesce(upper(r.room_stc.location), '')
    WINDOW w AS (PARTITION BY r.application_cd, r.account_id ORDER BY r.round_start_dttm, r.round_uuid)
),
sess AS (
    SELECT DISTINCT ON (session_uuid) account_id, session_dt, application_family_name, session_uuid,
           session_start_dttm, session_end_dttm, application_cd
    FROM game_activity, params
    WHERE session_dt = params.d AND application_cd IN (SELECT application_cd FROM scope)
),
att AS (
    SELECT f.*, s.session_start_dttm, s.session_end_dttm
    FROM facts_all f JOIN sess s
      ON s.account_id = f.account_id AND s.session_uuid = f.session_uuid AND s.session_dt = f.round_start_dt
     AND upper(s.application_family_name) = upper(f.application_family_name)
),
norm AS (
    SELECT application_cd, upper(trim(resource_cd, ' ')) AS resource_cd,
           upper(trim(resource_group_type_cd, ' ')) AS resource_group_type_cd
    FROM resources
),
cls AS (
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
),
cat AS (
    SELECT application_cd, resource_cd, resource_group_type_cd FROM (
        SELECT *, row_number() OVER (PARTITION BY application_cd, resource_cd
                                     ORDER BY declared DESC, resource_group_type_cd ASC) AS pos
        FROM cls) WHERE pos = 1
),
ga AS (
    SELECT DISTINCT ON (session_uuid) game_activity.* FROM game_activity, params
    WHERE activity_dt = params.d AND application_cd IN (SELECT application_cd FROM scope)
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
),
pairs AS (
    SELECT a.round_uuid, a.application_cd, a.account_id, a.room_location, a.room_name, a.room_order,
           u.operation_moment, u.debited_resource_col, u.resource_group_type_cd,
           CASE WHEN a.round_start_dttm < u.operation_moment AND u.operation_moment < a.round_end_dttm THEN 1
                WHEN a.session_start_dttm <= u.operation_moment AND u.operation_moment <= a.round_start_dttm
                     AND (a.daily_round_number = 1 OR u.operation_moment > a.prev_end
                          OR (a.prev_end IS NULL AND u.operation_moment > a.prev_start)) THEN 2
                ELSE 3 END AS use_moment
    FROM att a LEFT JOIN usage u
      ON u.application_cd = a.application_cd AND u.account_id = a.account_id AND u.activity_dt = a.round_start_dt
     AND u.operation_moment BETWEEN a.session_start_dttm AND a.session_end_dttm
)
SELECT round_uuid, application_cd, account_id, room_location, room_name, room_order, operation_moment,
       debited_resource_col, resource_group_type_cd, CAST(use_moment AS INTEGER) AS use_moment
FROM pairs WHERE use_moment IN (1, 2)
