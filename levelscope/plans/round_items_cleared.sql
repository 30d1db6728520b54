-- Items-cleared measure per round from the per-family telemetry encodings.
SELECT r.round_uuid, CASE upper(r.application_family_name)
                WHEN 'GAME 1' THEN TRY_CAST(r.round_end_map['explosiveness'] AS DOUBLE)
                WHEN 'GAME 2' THEN CASE WHEN r.round_end_map['exploded'] IS NULL THEN NULL WHEN list_bool_and(list_transform(string_split(trim(r.round_end_map['exploded'], '[]'), ','), lambda p: regexp_full_match(p, '\s*[+-]?[0-9]+\s*'))) THEN CAST(list_sum(list_transform(string_split(trim(r.round_end_map['exploded'], '[]'), ','), lambda p: CAST(trim(p) AS BIGINT))) AS DOUBLE) END
                WHEN 'GAME 3' THEN CASE WHEN r.round_end_map['items_cleared_per_move'] IS NULL THEN NULL WHEN list_bool_and(list_transform(string_split(trim(r.round_end_map['items_cleared_per_move'], '[]'), ','), lambda p: regexp_full_match(p, '\s*[+-]?[0-9]+\s*'))) THEN CAST(list_sum(list_transform(string_split(trim(r.round_end_map['items_cleared_per_move'], '[]'), ','), lambda p: CAST(trim(p) AS BIGINT))) AS DOUBLE) END
                WHEN 'GAME 4' THEN TRY_CAST(r.round_end_map['pieces_cleared'] AS DOUBLE)
           END AS items_cleared FROM (SELECT DISTINCT ON (round_uuid) * FROM rounds) r
