WITH calls AS (
    SELECT *,
        lag(if(pass = 1, 'P', 'R'), 2, '-') OVER in_drive
            || lag(if(pass = 1, 'P', 'R'), 1, '-') OVER in_drive AS previous_calls
    FROM scrimmage_plays
    WHERE posteam IS NOT NULL AND drive IS NOT NULL
    WINDOW in_drive AS (PARTITION BY season, game_id, drive, posteam ORDER BY play_id)
)
SELECT season, posteam AS team, previous_calls, count(*) AS n_plays,
    avg(if(pass = 1, 1, 0)) AS pass_rate, avg(epa) AS epa
FROM calls
GROUP BY ALL
