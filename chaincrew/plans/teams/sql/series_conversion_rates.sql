WITH openers AS (
    SELECT *
    FROM distinct_sides
    WHERE pass = 1 OR rush = 1
    QUALIFY play_id = min(play_id) OVER (PARTITION BY season, side, team, game_id, series)
)
SELECT season, side, team, if(pass = 1, 'dropback', 'rush') AS opener, count(*) AS n_series,
    avg(series_success) AS conversion_rate
FROM openers
GROUP BY ALL
