SELECT season, game_id, play_id, charting_id, date_pulled, week, is_screen_pass, is_trick_play,
    is_motion, is_no_huddle, is_rpo, is_play_action,
    count(DISTINCT charting_id) OVER play AS n_versions
FROM looks
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
WINDOW play AS (PARTITION BY season, game_id, play_id)
QUALIFY row_number() OVER (play ORDER BY date_pulled DESC NULLS LAST, charting_id DESC) = 1
