-- Moves-left label per round.
SELECT round_uuid,
       CASE WHEN m IS NULL THEN 'Not Informed'
            WHEN m BETWEEN 0 AND 3 THEN CAST(m AS VARCHAR)
            WHEN m BETWEEN 4 AND 5 THEN '4-5'
            WHEN m BETWEEN 6 AND 10 THEN '6-10'
            ELSE '11+' END AS moves_remaining_group
FROM (SELECT DISTINCT round_uuid, round_moves_stc.remaining AS m FROM rounds)
