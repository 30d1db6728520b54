-- Moves, reshuffles, frame rate and minutes per round.
SELECT r.round_uuid, r.round_moves_stc.remaining AS moves_remaining, r.round_moves_stc.used AS moves_used,
       CASE WHEN r.round_end_map['shuffle'] IS NULL THEN CAST(0 AS BIGINT) ELSE CASE WHEN regexp_full_match(r.round_end_map['shuffle'], '\s*[+-]?[0-9]+\s*') THEN CAST(trim(r.round_end_map['shuffle']) AS BIGINT) END END AS reshuffle, CASE WHEN r.round_end_map['avg_fps'] IS NOT NULL THEN TRY_CAST(r.round_end_map['avg_fps'] AS DOUBLE) ELSE TRY_CAST(r.round_end_map['fps'] AS DOUBLE) END AS mean_fps, CASE WHEN r.round_seconds_qty IS NULL THEN NULL WHEN r.round_seconds_qty >= 0 THEN ((r.round_seconds_qty + 30) // 60) / 1000.0 ELSE -((-r.round_seconds_qty + 30) // 60) / 1000.0 END AS round_duration_min
FROM (SELECT DISTINCT ON (round_uuid) * FROM rounds) r
