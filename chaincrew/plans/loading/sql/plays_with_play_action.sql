SELECT season, game_id, play_id, week, posteam, passer_player_id, passer_player_name, pass, epa,
    is_play_action,
    CASE WHEN l.season IS NULL THEN 'plays' WHEN p.season IS NULL THEN 'charting' ELSE 'both' END
        AS found_in
FROM all_plays AS p FULL JOIN looks AS l USING (season, game_id, play_id, week)
