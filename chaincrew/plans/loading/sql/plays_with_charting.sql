SELECT season, game_id, play_id,
    CASE WHEN l.season IS NULL THEN 'plays' WHEN p.season IS NULL THEN 'charting' ELSE 'both' END
        AS found_in,
    p.week, posteam, defteam, pass, rush, epa, charting_id, l.week AS charting_week,
    is_screen_pass, is_trick_play, is_motion, is_no_huddle, is_rpo, is_play_action
FROM all_plays AS p FULL JOIN looks AS l USING (season, game_id, play_id)
