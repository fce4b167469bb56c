WITH kept AS (
    SELECT season, posteam AS team, down, epa, if(pass = 1, 1, 0) AS passed,
        CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 6 THEN 'medium' ELSE 'long' END
            AS distance
    FROM rated_plays
    WHERE posteam IS NOT NULL AND down BETWEEN 1 AND 4 AND ydstogo IS NOT NULL
        AND score_differential BETWEEN -8 AND 8
),
own AS (
    SELECT season, team, down, distance, count(*) AS n_plays, avg(passed) AS pass_rate,
        avg(epa) AS epa
    FROM kept
    GROUP BY ALL
)
SELECT own.*, avg(rest.passed) AS others_pass_rate, avg(rest.epa) AS others_epa
FROM own
LEFT JOIN kept AS rest
    ON rest.season = own.season AND rest.down = own.down AND rest.distance = own.distance
    AND rest.team <> own.team
GROUP BY ALL
