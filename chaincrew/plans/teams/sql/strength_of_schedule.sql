WITH used AS (
    SELECT season, side, team, opponent, epa FROM rated_sides WHERE team <> opponent
),
benchmarks AS (
    SELECT season, side, own.team, opponent, avg(rest.epa) AS benchmark
    FROM (SELECT DISTINCT season, side, team, opponent FROM used) AS own
    JOIN used AS rest USING (season, side, opponent)
    WHERE rest.team <> own.team
    GROUP BY ALL
)
SELECT season, side, team, count(*) AS n_plays, count(DISTINCT opponent) AS n_opponents,
    avg(epa) AS epa, avg(benchmark) AS opponent_epa
FROM used LEFT JOIN benchmarks USING (season, side, team, opponent)
GROUP BY ALL
