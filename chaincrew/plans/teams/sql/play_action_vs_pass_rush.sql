WITH per_play AS (
    SELECT season, game_id, play_id, defteam AS team, sack, epa,
        max(number_of_pass_rushers) >= 5 AS is_blitz, bool_or(is_play_action) AS is_play_action
    FROM distinct_plays
    JOIN participation USING (season, old_game_id, play_id)
    JOIN looks USING (season, game_id, play_id)
    WHERE pass = 1 AND defteam IS NOT NULL
    GROUP BY ALL
)
SELECT season, team, is_blitz, is_play_action, count(*) AS n_plays,
    avg(if(sack = 1, 1, 0)) AS sack_rate, avg(epa) AS epa
FROM per_play
WHERE is_blitz IS NOT NULL AND is_play_action IS NOT NULL
GROUP BY ALL
