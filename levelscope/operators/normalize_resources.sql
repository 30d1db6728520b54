-- Catalog codes and declared groups trimmed of spaces and upper-cased.
WITH norm AS (
    SELECT application_cd, upper(trim(resource_cd, ' ')) AS resource_cd,
           upper(trim(resource_group_type_cd, ' ')) AS resource_group_type_cd
    FROM resources
) SELECT * FROM norm
