WITH new_plays AS (
    SELECT DISTINCT season, game_id, play_id, old_game_id, week, posteam, defteam,
        passer_player_id, passer_player_name,
        if(isnan(pass), NULL, pass) AS pass,
        if(isnan(rush), NULL, rush) AS rush,
        if(isnan(epa), NULL, epa) AS epa,
        if(isnan(down), NULL, down) AS down,
        if(isnan(ydstogo), NULL, ydstogo) AS ydstogo,
        if(isnan(series), NULL, series) AS series,
        if(isnan(series_success), NULL, series_success) AS series_success
    FROM play_reloads JOIN good_downloads USING (download_id)
    WHERE is_newest
),
old_plays AS (
    SELECT * FROM distinct_plays WHERE season IN (SELECT season FROM good_downloads)
),
compared AS (
    SELECT season, game_id, play_id, o.epa AS old_epa, n.epa AS new_epa,
        CASE WHEN o.season IS NULL THEN 'added' WHEN n.season IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        [
            if(o.old_game_id IS DISTINCT FROM n.old_game_id, 'old_game_id', NULL),
            if(o.week IS DISTINCT FROM n.week, 'week', NULL),
            if(o.posteam IS DISTINCT FROM n.posteam, 'posteam', NULL),
            if(o.defteam IS DISTINCT FROM n.defteam, 'defteam', NULL),
            if(o.pass IS DISTINCT FROM n.pass, 'pass', NULL),
            if(o.rush IS DISTINCT FROM n.rush, 'rush', NULL),
            if(o.epa IS DISTINCT FROM n.epa, 'epa', NULL),
            if(o.down IS DISTINCT FROM n.down, 'down', NULL),
            if(o.ydstogo IS DISTINCT FROM n.ydstogo, 'ydstogo', NULL),
            if(o.series IS DISTINCT FROM n.series, 'series', NULL),
            if(o.series_success IS DISTINCT FROM n.series_success, 'series_success', NULL),
            if(o.passer_player_id IS DISTINCT FROM n.passer_player_id, 'passer_player_id', NULL),
            if(o.passer_player_name IS DISTINCT FROM n.passer_player_name,
                'passer_player_name', NULL)
        ] AS differences
    FROM old_plays AS o FULL JOIN new_plays AS n USING (season, game_id, play_id)
)
SELECT season, game_id, play_id, change,
    list_filter(differences, lambda name: name IS NOT NULL AND change = 'changed')
        AS changed_columns,
    old_epa, new_epa
FROM compared
WHERE change <> 'changed' OR list_count(differences) > 0
