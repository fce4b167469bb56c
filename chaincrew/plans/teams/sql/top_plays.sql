SELECT season, side, team,
    row_number() OVER (
        PARTITION BY season, side, team ORDER BY if(side = 'offense', -epa, epa), game_id, play_id
    )::INT AS position,
    game_id, play_id, week, epa, description
FROM rated_sides
QUALIFY position <= 10
