WITH play_keys (side_table, season, game, play_id) AS (
    SELECT 'participation', season, old_game_id, play_id FROM plays
    UNION ALL
    SELECT 'charting', season, game_id, play_id FROM plays
),
side_keys (side_table, season, game, play_id) AS (
    SELECT 'participation', season, old_game_id, play_id FROM participation
    UNION ALL
    SELECT 'charting', season, game_id, play_id FROM looks
),
repeated_keys AS (
    SELECT * FROM side_keys GROUP BY side_table, season, game, play_id HAVING count(*) > 1
),
counted (what, side_table, season) AS (
    SELECT 'play', side_table, season FROM play_keys
    UNION ALL
    SELECT 'unmatched', side_table, season
    FROM play_keys ANTI JOIN side_keys USING (side_table, season, game, play_id)
    UNION ALL
    SELECT 'multiplied', side_table, season
    FROM play_keys SEMI JOIN repeated_keys USING (side_table, season, game, play_id)
    UNION ALL
    SELECT 'side_row', side_table, season FROM side_keys
    UNION ALL
    SELECT if(game IS NULL OR play_id IS NULL, 'null_key', 'orphan'), side_table, season
    FROM side_keys ANTI JOIN play_keys USING (side_table, season, game, play_id)
    UNION ALL
    SELECT 'joined', side_table, season
    FROM play_keys LEFT JOIN side_keys USING (side_table, season, game, play_id)
)
SELECT side_table, season,
    count(*) FILTER (what = 'play') AS n_plays,
    count(*) FILTER (what = 'unmatched') AS n_unmatched,
    count(*) FILTER (what = 'multiplied') AS n_multiplied,
    count(*) FILTER (what = 'side_row') AS n_side_rows,
    count(*) FILTER (what = 'null_key') AS n_null_key,
    count(*) FILTER (what = 'orphan') AS n_orphans,
    count(*) FILTER (what = 'joined') AS n_joined
FROM counted
GROUP BY ALL
