-- Standard group of every catalog row.
WITH norm AS (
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
) SELECT * FROM cls
