WITH moves AS (
    SELECT *, row_number() OVER career AS n,
        posteam IS DISTINCT FROM lag(posteam) OVER career AS moved
    FROM dropbacks
    WHERE posteam IS NOT NULL
    WINDOW career AS (PARTITION BY passer_player_id ORDER BY season, week, game_id, play_id)
),
numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY passer_player_id ORDER BY n)::INT AS stint
    FROM moves
)
SELECT passer_player_id, stint, posteam AS team, first(game_id ORDER BY n) AS first_game_id,
    last(game_id ORDER BY n) AS last_game_id, count(DISTINCT game_id) AS n_games,
    count(*) AS dropbacks, avg(epa) AS epa
FROM numbered
GROUP BY ALL
