WITH elevens AS (
    SELECT season, old_game_id, play_id, string_agg(player_id, ';' ORDER BY player_id) AS lineup
    FROM on_field
    WHERE side = 'offense'
    GROUP BY ALL
    HAVING count(*) = 11
)
SELECT season, posteam AS team, lineup, count(*) AS n_plays, count(DISTINCT game_id) AS n_games,
    avg(if(pass = 1, 1, 0)) AS pass_rate, avg(epa) AS epa, avg((epa > 0)::INT) AS success_rate
FROM rated_plays JOIN elevens USING (season, old_game_id, play_id)
WHERE posteam IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
