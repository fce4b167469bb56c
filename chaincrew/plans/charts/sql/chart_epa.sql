WITH per_side AS (
    SELECT season, side, team, avg(epa) AS epa FROM chart_rows GROUP BY ALL
),
points AS (
    SELECT season, 'epa' AS chart, team, o.epa AS x, d.epa AS y
    FROM per_side AS o JOIN per_side AS d USING (season, team)
    WHERE o.side = 'offense' AND d.side = 'defense'
)
SELECT season, chart, team,
    row_number() OVER (PARTITION BY season, chart ORDER BY team)::INT AS position, x, y, logo, color
FROM points JOIN complete_teams USING (team)
WHERE x IS NOT NULL AND y IS NOT NULL
