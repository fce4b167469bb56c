SELECT game_id, play_id, passer_player_id, row_number() OVER career AS dropback_number,
    CASE WHEN dropback_number >= 100 THEN avg(epa) OVER (career ROWS 99 PRECEDING) END
        AS rolling_epa,
    avg(epa) OVER career AS career_epa
FROM dropbacks
WHERE epa IS NOT NULL
WINDOW career AS (PARTITION BY passer_player_id ORDER BY season, week, game_id, play_id)
