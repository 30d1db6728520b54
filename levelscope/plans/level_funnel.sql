-- Per app and main-content level, up to the day before the newest round date: players who played it,
-- players who won it, and players whose furthest main level it is and who have not played the app
-- for more than 7 days.
WITH params AS (SELECT max(round_start_dt) - 1 AS as_of FROM rounds),
lv AS (
    SELECT application_cd, upper(room_name) AS name_key, coalesce(upper(location_name), '') AS loc_key,
           min(order_num) AS order_num
    FROM levels WHERE room_name IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
    SELECT r.application_cd, r.account_id, r.round_start_dt, r.round_result_cd,
           CASE WHEN lv.order_num BETWEEN 1 AND 100000 THEN lv.order_num END AS level
    FROM rounds r CROSS JOIN params
    LEFT JOIN lv ON lv.application_cd = r.application_cd AND lv.name_key = upper(r.room_stc.name)
                AND lv.loc_key = coalesce(upper(r.room_stc.location), '')
    WHERE r.round_start_dt <= params.as_of
),
players AS (
    SELECT application_cd, account_id, max(level) AS top, max(round_start_dt) AS last_dt FROM r GROUP BY 1, 2
),
per_level AS (
    SELECT application_cd, account_id, level,
           max(CASE WHEN upper(round_result_cd) = 'WIN' THEN 1 ELSE 0 END) AS won
    FROM r WHERE level IS NOT NULL GROUP BY 1, 2, 3
)
SELECT pl.application_cd, pl.level AS room_order, count(*) AS players, sum(pl.won) AS winners,
       sum(CASE WHEN pl.level = p.top AND (SELECT as_of FROM params) - p.last_dt > 7 THEN 1 ELSE 0 END)
           AS stopped_players,
       sum(CASE WHEN pl.level = p.top AND (SELECT as_of FROM params) - p.last_dt > 7 THEN 1 ELSE 0 END)
           / count(*) AS stop_rate
FROM per_level pl JOIN players p ON p.application_cd = pl.application_cd AND p.account_id = pl.account_id
GROUP BY 1, 2
