WITH cells (season, column_name, text, number) AS (
    SELECT season, 'game_id', game_id, NULL FROM all_plays
    UNION ALL
    SELECT season, 'play_id', play_id::VARCHAR, play_id FROM all_plays
    UNION ALL
    SELECT season, 'old_game_id', old_game_id, NULL FROM all_plays
    UNION ALL
    SELECT season, 'week', week::VARCHAR, week FROM all_plays
    UNION ALL
    SELECT season, 'posteam', posteam, NULL FROM all_plays
    UNION ALL
    SELECT season, 'defteam', defteam, NULL FROM all_plays
    UNION ALL
    SELECT season, 'pass', pass::VARCHAR, pass FROM all_plays
    UNION ALL
    SELECT season, 'rush', rush::VARCHAR, rush FROM all_plays
    UNION ALL
    SELECT season, 'epa', epa::VARCHAR, epa FROM all_plays
    UNION ALL
    SELECT season, 'down', down::VARCHAR, down FROM all_plays
    UNION ALL
    SELECT season, 'ydstogo', ydstogo::VARCHAR, ydstogo FROM all_plays
    UNION ALL
    SELECT season, 'series', series::VARCHAR, series FROM all_plays
    UNION ALL
    SELECT season, 'series_success', series_success::VARCHAR, series_success FROM all_plays
    UNION ALL
    SELECT season, 'passer_player_id', passer_player_id, NULL FROM all_plays
    UNION ALL
    SELECT season, 'passer_player_name', passer_player_name, NULL FROM all_plays
)
SELECT season, column_name, count(*) AS n_rows, count(*) - count(text) AS n_missing,
    count(DISTINCT if(number = 0, '0', text)) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
