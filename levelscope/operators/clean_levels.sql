-- The level lookup reduced to one (lowest non-NULL) order per app, upper-cased name and location.
SELECT application_cd,
       upper(room_name) AS room_name_key,
       coalesce(upper(location_name), '') AS location_key,
       min(order_num) AS order_num
FROM levels
WHERE room_name IS NOT NULL
GROUP BY 1, 2, 3
