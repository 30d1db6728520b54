-- Level order and content label per round, as the churn report labels them.
WITH lv AS (
    SELECT application_cd, upper(room_name) AS name_key, coalesce(upper(location_name), '') AS loc_key,
           min(order_num) AS order_num
    FROM levels WHERE room_name IS NOT NULL GROUP BY 1, 2, 3
), r AS (
    SELECT DISTINCT round_uuid, application_cd, room_stc FROM rounds
)
SELECT r.round_uuid,
       r.room_stc.location AS room_location,
       r.room_stc.name AS room_name,
       coalesce(lv.order_num, r.room_stc."order") AS room_order,
       CASE WHEN lv.order_num BETWEEN 1 AND 100000 THEN 'Main Content' ELSE 'Side Content' END AS main_content_ind
FROM r LEFT JOIN lv
  ON lv.application_cd = r.application_cd
 AND lv.name_key = upper(r.room_stc.name)
 AND lv.loc_key = coalesce(upper(r.room_stc.location), '')
