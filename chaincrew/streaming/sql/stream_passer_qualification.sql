SELECT season, passer_player_id, passer_player_name AS name, week, game_id, play_id,
    posteam AS team, avg(epa) OVER so_far AS epa
FROM dropbacks
WHERE passer_player_name IS NOT NULL
WINDOW so_far AS (
    PARTITION BY season, passer_player_id, passer_player_name ORDER BY week, game_id, play_id
)
QUALIFY row_number() OVER so_far = 91
