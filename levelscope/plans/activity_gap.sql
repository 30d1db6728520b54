-- Days from each player-day to the next active date, or to the day after the processing date.
WITH params AS (SELECT max(round_start_dt) - 1 AS d FROM rounds),
lv AS (
    SELECT application_cd, upper(room_name) AS name_key, coalesce(upper(location_name), '') AS loc_key,
           min(order_num) AS order_num
    FROM levels WHERE room_name IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
    SELECT DISTINCT rounds.* FROM rounds, params
    WHERE round_start_dt BETWEEN params.d - 21 AND params.d
      AND upper(application_family_name) IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4')
),
cr AS (
    SELECT r.round_uuid, r.round_start_dt, r.round_start_dttm, r.round_result_cd, r.account_id, r.application_cd,
           r.application_family_name AS application_family, r.market_cd, r.payer_ind, r.application_version_val,
           r.room_stc.location AS room_location, r.room_stc.name AS room_name,
           coalesce(lv.order_num, r.room_stc."order") AS room_order,
           CASE WHEN lv.order_num BETWEEN 1 AND 100000 THEN 'Main Content' ELSE 'Side Content' END AS main_content_ind,
           r.round_moves_stc.remaining AS moves_remaining_group
    FROM r LEFT JOIN lv
      ON lv.application_cd = r.application_cd
     AND lv.name_key = upper(r.room_stc.name)
     AND lv.loc_key = coalesce(upper(r.room_stc.location), '')
),
ranked AS (
    SELECT cr.*, row_number() OVER (PARTITION BY application_cd, account_id, round_start_dt
                                    ORDER BY round_start_dttm DESC, round_uuid DESC) AS pos
    FROM cr
),
ldr AS (
    SELECT application_cd, account_id, round_start_dt, round_result_cd, application_family, market_cd,
           room_location, room_name, room_order, main_content_ind, payer_ind, application_version_val,
           CASE WHEN moves_remaining_group IS NULL THEN 'Not Informed'
                WHEN moves_remaining_group BETWEEN 0 AND 3 THEN CAST(moves_remaining_group AS VARCHAR)
                WHEN moves_remaining_group BETWEEN 4 AND 5 THEN '4-5'
                WHEN moves_remaining_group BETWEEN 6 AND 10 THEN '6-10'
                ELSE '11+' END AS moves_remaining_group,
           lead(round_start_dt) OVER (PARTITION BY application_cd, account_id ORDER BY round_start_dt)
               AS next_round_start_dt
    FROM ranked WHERE pos = 1
),
gap AS (
    SELECT ldr.*, CAST(date_diff('day', round_start_dt, coalesce(next_round_start_dt, params.d + 1)) AS INTEGER)
               AS days_between
    FROM ldr, params
),
flag AS (
    SELECT gap.*, CASE WHEN days_between > 7 THEN 1 ELSE 0 END AS churned_d07 FROM gap
),
report AS (
    SELECT params.d AS date_to_process, round_start_dt, application_cd, application_family, market_cd, room_location,
           room_name, room_order, main_content_ind,
           CASE WHEN application_version_val IS NULL THEN NULL
                ELSE array_to_string(string_split(application_version_val, '.')[1:2], '.') END
               AS short_app_version_val,
           round_result_cd, moves_remaining_group, payer_ind,
           count(DISTINCT account_id) AS dau, CAST(sum(churned_d07) AS BIGINT) AS d7_churned
    FROM flag, params
    GROUP BY ALL
)
SELECT application_cd, account_id, round_start_dt, next_round_start_dt, days_between FROM gap
