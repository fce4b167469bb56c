SELECT season, game_id, posteam AS team, series, play_id AS first_play_id, defteam, down, ydstogo,
    series_success, count(*) OVER whole AS n_plays, avg(epa) OVER whole AS epa
FROM scrimmage_plays
WHERE posteam IS NOT NULL AND ydstogo <= 3
WINDOW whole AS (PARTITION BY season, game_id, posteam, series)
QUALIFY play_id = min(play_id) OVER whole
