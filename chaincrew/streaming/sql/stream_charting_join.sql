SELECT DISTINCT charting_id, season, game_id, play_id, posteam, epa, is_screen_pass, is_trick_play,
    is_motion, is_no_huddle, is_rpo, is_play_action,
    (epoch_us(date_pulled) - epoch_us(time_of_day)) // 1000000 AS lag_seconds
FROM all_plays JOIN looks USING (season, game_id, play_id)
WHERE date_pulled BETWEEN time_of_day AND time_of_day + INTERVAL 168 HOURS
